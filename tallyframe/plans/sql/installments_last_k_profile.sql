-- Profiles over each applicant's newest 1, 5, 10, 20, 50 and 100 instalments.
WITH g AS (
    SELECT SK_ID_CURR, NUM_INSTALMENT_VERSION,
           DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS instalment_paid_late_in_days,
           AMT_PAYMENT - AMT_INSTALMENT AS instalment_paid_over_amount,
           CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN 1 ELSE 0 END AS instalment_paid_late,
           CASE WHEN AMT_PAYMENT - AMT_INSTALMENT > 0 THEN 1 ELSE 0 END AS instalment_paid_over,
           row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_INSTALMENT DESC NULLS LAST, SK_ID_PREV DESC NULLS LAST, NUM_INSTALMENT_NUMBER DESC NULLS LAST, NUM_INSTALMENT_VERSION DESC NULLS LAST, DAYS_ENTRY_PAYMENT DESC NULLS LAST, AMT_INSTALMENT DESC NULLS LAST, AMT_PAYMENT DESC NULLS LAST) AS rn
    FROM installments_payments
)
SELECT SK_ID_CURR,
    CAST(coalesce(sum(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1), 0) AS DOUBLE) AS last_1_NUM_INSTALMENT_VERSION_sum,
    avg(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) AS last_1_NUM_INSTALMENT_VERSION_mean,
    CAST(max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) AS DOUBLE) AS last_1_NUM_INSTALMENT_VERSION_max,
    CAST(min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) AS DOUBLE) AS last_1_NUM_INSTALMENT_VERSION_min,
    stddev_samp(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) AS last_1_NUM_INSTALMENT_VERSION_std,
    quantile_cont(NUM_INSTALMENT_VERSION, 0.5) FILTER (WHERE rn <= 1) AS last_1_NUM_INSTALMENT_VERSION_median,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) = count(*) FILTER (WHERE rn <= 1)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) THEN NULL WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) = 2 THEN 0.0 ELSE skewness(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) - 2) / sqrt(count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) - 1)) END AS last_1_NUM_INSTALMENT_VERSION_skew,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) = count(*) FILTER (WHERE rn <= 1)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) THEN NULL ELSE kurtosis_pop(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) END AS last_1_NUM_INSTALMENT_VERSION_kurt,
    CASE WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 1) = count(*) FILTER (WHERE rn <= 1) THEN quantile_cont(NUM_INSTALMENT_VERSION, 0.75) FILTER (WHERE rn <= 1) - quantile_cont(NUM_INSTALMENT_VERSION, 0.25) FILTER (WHERE rn <= 1) END AS last_1_NUM_INSTALMENT_VERSION_iqr,
    CAST(coalesce(sum(instalment_paid_late_in_days) FILTER (WHERE rn <= 1), 0) AS DOUBLE) AS last_1_instalment_paid_late_in_days_sum,
    avg(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) AS last_1_instalment_paid_late_in_days_mean,
    CAST(max(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) AS DOUBLE) AS last_1_instalment_paid_late_in_days_max,
    CAST(min(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) AS DOUBLE) AS last_1_instalment_paid_late_in_days_min,
    stddev_samp(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) AS last_1_instalment_paid_late_in_days_std,
    quantile_cont(instalment_paid_late_in_days, 0.5) FILTER (WHERE rn <= 1) AS last_1_instalment_paid_late_in_days_median,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) = count(*) FILTER (WHERE rn <= 1)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) THEN NULL WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) = 2 THEN 0.0 ELSE skewness(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) - 2) / sqrt(count(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) - 1)) END AS last_1_instalment_paid_late_in_days_skew,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) = count(*) FILTER (WHERE rn <= 1)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) THEN NULL ELSE kurtosis_pop(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) END AS last_1_instalment_paid_late_in_days_kurt,
    CASE WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 1) = count(*) FILTER (WHERE rn <= 1) THEN quantile_cont(instalment_paid_late_in_days, 0.75) FILTER (WHERE rn <= 1) - quantile_cont(instalment_paid_late_in_days, 0.25) FILTER (WHERE rn <= 1) END AS last_1_instalment_paid_late_in_days_iqr,
    CAST(coalesce(sum(instalment_paid_over_amount) FILTER (WHERE rn <= 1), 0) AS DOUBLE) AS last_1_instalment_paid_over_amount_sum,
    avg(instalment_paid_over_amount) FILTER (WHERE rn <= 1) AS last_1_instalment_paid_over_amount_mean,
    CAST(max(instalment_paid_over_amount) FILTER (WHERE rn <= 1) AS DOUBLE) AS last_1_instalment_paid_over_amount_max,
    CAST(min(instalment_paid_over_amount) FILTER (WHERE rn <= 1) AS DOUBLE) AS last_1_instalment_paid_over_amount_min,
    stddev_samp(instalment_paid_over_amount) FILTER (WHERE rn <= 1) AS last_1_instalment_paid_over_amount_std,
    quantile_cont(instalment_paid_over_amount, 0.5) FILTER (WHERE rn <= 1) AS last_1_instalment_paid_over_amount_median,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 1) = count(*) FILTER (WHERE rn <= 1)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 1) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 1) THEN NULL WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 1) = 2 THEN 0.0 ELSE skewness(instalment_paid_over_amount) FILTER (WHERE rn <= 1) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 1) - 2) / sqrt(count(instalment_paid_over_amount) FILTER (WHERE rn <= 1) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 1) - 1)) END AS last_1_instalment_paid_over_amount_skew,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 1) = count(*) FILTER (WHERE rn <= 1)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 1) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 1) THEN NULL ELSE kurtosis_pop(instalment_paid_over_amount) FILTER (WHERE rn <= 1) END AS last_1_instalment_paid_over_amount_kurt,
    CASE WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 1) = count(*) FILTER (WHERE rn <= 1) THEN quantile_cont(instalment_paid_over_amount, 0.75) FILTER (WHERE rn <= 1) - quantile_cont(instalment_paid_over_amount, 0.25) FILTER (WHERE rn <= 1) END AS last_1_instalment_paid_over_amount_iqr,
    CAST(count(instalment_paid_late) FILTER (WHERE rn <= 1) AS DOUBLE) AS last_1_instalment_paid_late_count,
    avg(instalment_paid_late) FILTER (WHERE rn <= 1) AS last_1_instalment_paid_late_mean,
    CAST(count(instalment_paid_over) FILTER (WHERE rn <= 1) AS DOUBLE) AS last_1_instalment_paid_over_count,
    avg(instalment_paid_over) FILTER (WHERE rn <= 1) AS last_1_instalment_paid_over_mean,
    CAST(coalesce(sum(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5), 0) AS DOUBLE) AS last_5_NUM_INSTALMENT_VERSION_sum,
    avg(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) AS last_5_NUM_INSTALMENT_VERSION_mean,
    CAST(max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) AS DOUBLE) AS last_5_NUM_INSTALMENT_VERSION_max,
    CAST(min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) AS DOUBLE) AS last_5_NUM_INSTALMENT_VERSION_min,
    stddev_samp(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) AS last_5_NUM_INSTALMENT_VERSION_std,
    quantile_cont(NUM_INSTALMENT_VERSION, 0.5) FILTER (WHERE rn <= 5) AS last_5_NUM_INSTALMENT_VERSION_median,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) = count(*) FILTER (WHERE rn <= 5)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) THEN NULL WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) = 2 THEN 0.0 ELSE skewness(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) - 2) / sqrt(count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) - 1)) END AS last_5_NUM_INSTALMENT_VERSION_skew,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) = count(*) FILTER (WHERE rn <= 5)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) THEN NULL ELSE kurtosis_pop(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) END AS last_5_NUM_INSTALMENT_VERSION_kurt,
    CASE WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 5) = count(*) FILTER (WHERE rn <= 5) THEN quantile_cont(NUM_INSTALMENT_VERSION, 0.75) FILTER (WHERE rn <= 5) - quantile_cont(NUM_INSTALMENT_VERSION, 0.25) FILTER (WHERE rn <= 5) END AS last_5_NUM_INSTALMENT_VERSION_iqr,
    CAST(coalesce(sum(instalment_paid_late_in_days) FILTER (WHERE rn <= 5), 0) AS DOUBLE) AS last_5_instalment_paid_late_in_days_sum,
    avg(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) AS last_5_instalment_paid_late_in_days_mean,
    CAST(max(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) AS DOUBLE) AS last_5_instalment_paid_late_in_days_max,
    CAST(min(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) AS DOUBLE) AS last_5_instalment_paid_late_in_days_min,
    stddev_samp(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) AS last_5_instalment_paid_late_in_days_std,
    quantile_cont(instalment_paid_late_in_days, 0.5) FILTER (WHERE rn <= 5) AS last_5_instalment_paid_late_in_days_median,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) = count(*) FILTER (WHERE rn <= 5)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) THEN NULL WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) = 2 THEN 0.0 ELSE skewness(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) - 2) / sqrt(count(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) - 1)) END AS last_5_instalment_paid_late_in_days_skew,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) = count(*) FILTER (WHERE rn <= 5)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) THEN NULL ELSE kurtosis_pop(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) END AS last_5_instalment_paid_late_in_days_kurt,
    CASE WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 5) = count(*) FILTER (WHERE rn <= 5) THEN quantile_cont(instalment_paid_late_in_days, 0.75) FILTER (WHERE rn <= 5) - quantile_cont(instalment_paid_late_in_days, 0.25) FILTER (WHERE rn <= 5) END AS last_5_instalment_paid_late_in_days_iqr,
    CAST(coalesce(sum(instalment_paid_over_amount) FILTER (WHERE rn <= 5), 0) AS DOUBLE) AS last_5_instalment_paid_over_amount_sum,
    avg(instalment_paid_over_amount) FILTER (WHERE rn <= 5) AS last_5_instalment_paid_over_amount_mean,
    CAST(max(instalment_paid_over_amount) FILTER (WHERE rn <= 5) AS DOUBLE) AS last_5_instalment_paid_over_amount_max,
    CAST(min(instalment_paid_over_amount) FILTER (WHERE rn <= 5) AS DOUBLE) AS last_5_instalment_paid_over_amount_min,
    stddev_samp(instalment_paid_over_amount) FILTER (WHERE rn <= 5) AS last_5_instalment_paid_over_amount_std,
    quantile_cont(instalment_paid_over_amount, 0.5) FILTER (WHERE rn <= 5) AS last_5_instalment_paid_over_amount_median,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 5) = count(*) FILTER (WHERE rn <= 5)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 5) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 5) THEN NULL WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 5) = 2 THEN 0.0 ELSE skewness(instalment_paid_over_amount) FILTER (WHERE rn <= 5) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 5) - 2) / sqrt(count(instalment_paid_over_amount) FILTER (WHERE rn <= 5) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 5) - 1)) END AS last_5_instalment_paid_over_amount_skew,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 5) = count(*) FILTER (WHERE rn <= 5)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 5) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 5) THEN NULL ELSE kurtosis_pop(instalment_paid_over_amount) FILTER (WHERE rn <= 5) END AS last_5_instalment_paid_over_amount_kurt,
    CASE WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 5) = count(*) FILTER (WHERE rn <= 5) THEN quantile_cont(instalment_paid_over_amount, 0.75) FILTER (WHERE rn <= 5) - quantile_cont(instalment_paid_over_amount, 0.25) FILTER (WHERE rn <= 5) END AS last_5_instalment_paid_over_amount_iqr,
    CAST(count(instalment_paid_late) FILTER (WHERE rn <= 5) AS DOUBLE) AS last_5_instalment_paid_late_count,
    avg(instalment_paid_late) FILTER (WHERE rn <= 5) AS last_5_instalment_paid_late_mean,
    CAST(count(instalment_paid_over) FILTER (WHERE rn <= 5) AS DOUBLE) AS last_5_instalment_paid_over_count,
    avg(instalment_paid_over) FILTER (WHERE rn <= 5) AS last_5_instalment_paid_over_mean,
    CAST(coalesce(sum(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10), 0) AS DOUBLE) AS last_10_NUM_INSTALMENT_VERSION_sum,
    avg(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) AS last_10_NUM_INSTALMENT_VERSION_mean,
    CAST(max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) AS DOUBLE) AS last_10_NUM_INSTALMENT_VERSION_max,
    CAST(min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) AS DOUBLE) AS last_10_NUM_INSTALMENT_VERSION_min,
    stddev_samp(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) AS last_10_NUM_INSTALMENT_VERSION_std,
    quantile_cont(NUM_INSTALMENT_VERSION, 0.5) FILTER (WHERE rn <= 10) AS last_10_NUM_INSTALMENT_VERSION_median,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) = count(*) FILTER (WHERE rn <= 10)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) THEN NULL WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) = 2 THEN 0.0 ELSE skewness(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) - 2) / sqrt(count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) - 1)) END AS last_10_NUM_INSTALMENT_VERSION_skew,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) = count(*) FILTER (WHERE rn <= 10)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) THEN NULL ELSE kurtosis_pop(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) END AS last_10_NUM_INSTALMENT_VERSION_kurt,
    CASE WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 10) = count(*) FILTER (WHERE rn <= 10) THEN quantile_cont(NUM_INSTALMENT_VERSION, 0.75) FILTER (WHERE rn <= 10) - quantile_cont(NUM_INSTALMENT_VERSION, 0.25) FILTER (WHERE rn <= 10) END AS last_10_NUM_INSTALMENT_VERSION_iqr,
    CAST(coalesce(sum(instalment_paid_late_in_days) FILTER (WHERE rn <= 10), 0) AS DOUBLE) AS last_10_instalment_paid_late_in_days_sum,
    avg(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) AS last_10_instalment_paid_late_in_days_mean,
    CAST(max(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) AS DOUBLE) AS last_10_instalment_paid_late_in_days_max,
    CAST(min(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) AS DOUBLE) AS last_10_instalment_paid_late_in_days_min,
    stddev_samp(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) AS last_10_instalment_paid_late_in_days_std,
    quantile_cont(instalment_paid_late_in_days, 0.5) FILTER (WHERE rn <= 10) AS last_10_instalment_paid_late_in_days_median,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) = count(*) FILTER (WHERE rn <= 10)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) THEN NULL WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) = 2 THEN 0.0 ELSE skewness(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) - 2) / sqrt(count(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) - 1)) END AS last_10_instalment_paid_late_in_days_skew,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) = count(*) FILTER (WHERE rn <= 10)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) THEN NULL ELSE kurtosis_pop(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) END AS last_10_instalment_paid_late_in_days_kurt,
    CASE WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 10) = count(*) FILTER (WHERE rn <= 10) THEN quantile_cont(instalment_paid_late_in_days, 0.75) FILTER (WHERE rn <= 10) - quantile_cont(instalment_paid_late_in_days, 0.25) FILTER (WHERE rn <= 10) END AS last_10_instalment_paid_late_in_days_iqr,
    CAST(coalesce(sum(instalment_paid_over_amount) FILTER (WHERE rn <= 10), 0) AS DOUBLE) AS last_10_instalment_paid_over_amount_sum,
    avg(instalment_paid_over_amount) FILTER (WHERE rn <= 10) AS last_10_instalment_paid_over_amount_mean,
    CAST(max(instalment_paid_over_amount) FILTER (WHERE rn <= 10) AS DOUBLE) AS last_10_instalment_paid_over_amount_max,
    CAST(min(instalment_paid_over_amount) FILTER (WHERE rn <= 10) AS DOUBLE) AS last_10_instalment_paid_over_amount_min,
    stddev_samp(instalment_paid_over_amount) FILTER (WHERE rn <= 10) AS last_10_instalment_paid_over_amount_std,
    quantile_cont(instalment_paid_over_amount, 0.5) FILTER (WHERE rn <= 10) AS last_10_instalment_paid_over_amount_median,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 10) = count(*) FILTER (WHERE rn <= 10)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 10) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 10) THEN NULL WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 10) = 2 THEN 0.0 ELSE skewness(instalment_paid_over_amount) FILTER (WHERE rn <= 10) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 10) - 2) / sqrt(count(instalment_paid_over_amount) FILTER (WHERE rn <= 10) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 10) - 1)) END AS last_10_instalment_paid_over_amount_skew,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 10) = count(*) FILTER (WHERE rn <= 10)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 10) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 10) THEN NULL ELSE kurtosis_pop(instalment_paid_over_amount) FILTER (WHERE rn <= 10) END AS last_10_instalment_paid_over_amount_kurt,
    CASE WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 10) = count(*) FILTER (WHERE rn <= 10) THEN quantile_cont(instalment_paid_over_amount, 0.75) FILTER (WHERE rn <= 10) - quantile_cont(instalment_paid_over_amount, 0.25) FILTER (WHERE rn <= 10) END AS last_10_instalment_paid_over_amount_iqr,
    CAST(count(instalment_paid_late) FILTER (WHERE rn <= 10) AS DOUBLE) AS last_10_instalment_paid_late_count,
    avg(instalment_paid_late) FILTER (WHERE rn <= 10) AS last_10_instalment_paid_late_mean,
    CAST(count(instalment_paid_over) FILTER (WHERE rn <= 10) AS DOUBLE) AS last_10_instalment_paid_over_count,
    avg(instalment_paid_over) FILTER (WHERE rn <= 10) AS last_10_instalment_paid_over_mean,
    CAST(coalesce(sum(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20), 0) AS DOUBLE) AS last_20_NUM_INSTALMENT_VERSION_sum,
    avg(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) AS last_20_NUM_INSTALMENT_VERSION_mean,
    CAST(max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) AS DOUBLE) AS last_20_NUM_INSTALMENT_VERSION_max,
    CAST(min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) AS DOUBLE) AS last_20_NUM_INSTALMENT_VERSION_min,
    stddev_samp(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) AS last_20_NUM_INSTALMENT_VERSION_std,
    quantile_cont(NUM_INSTALMENT_VERSION, 0.5) FILTER (WHERE rn <= 20) AS last_20_NUM_INSTALMENT_VERSION_median,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) = count(*) FILTER (WHERE rn <= 20)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) THEN NULL WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) = 2 THEN 0.0 ELSE skewness(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) - 2) / sqrt(count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) - 1)) END AS last_20_NUM_INSTALMENT_VERSION_skew,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) = count(*) FILTER (WHERE rn <= 20)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) THEN NULL ELSE kurtosis_pop(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) END AS last_20_NUM_INSTALMENT_VERSION_kurt,
    CASE WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 20) = count(*) FILTER (WHERE rn <= 20) THEN quantile_cont(NUM_INSTALMENT_VERSION, 0.75) FILTER (WHERE rn <= 20) - quantile_cont(NUM_INSTALMENT_VERSION, 0.25) FILTER (WHERE rn <= 20) END AS last_20_NUM_INSTALMENT_VERSION_iqr,
    CAST(coalesce(sum(instalment_paid_late_in_days) FILTER (WHERE rn <= 20), 0) AS DOUBLE) AS last_20_instalment_paid_late_in_days_sum,
    avg(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) AS last_20_instalment_paid_late_in_days_mean,
    CAST(max(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) AS DOUBLE) AS last_20_instalment_paid_late_in_days_max,
    CAST(min(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) AS DOUBLE) AS last_20_instalment_paid_late_in_days_min,
    stddev_samp(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) AS last_20_instalment_paid_late_in_days_std,
    quantile_cont(instalment_paid_late_in_days, 0.5) FILTER (WHERE rn <= 20) AS last_20_instalment_paid_late_in_days_median,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) = count(*) FILTER (WHERE rn <= 20)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) THEN NULL WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) = 2 THEN 0.0 ELSE skewness(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) - 2) / sqrt(count(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) - 1)) END AS last_20_instalment_paid_late_in_days_skew,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) = count(*) FILTER (WHERE rn <= 20)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) THEN NULL ELSE kurtosis_pop(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) END AS last_20_instalment_paid_late_in_days_kurt,
    CASE WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 20) = count(*) FILTER (WHERE rn <= 20) THEN quantile_cont(instalment_paid_late_in_days, 0.75) FILTER (WHERE rn <= 20) - quantile_cont(instalment_paid_late_in_days, 0.25) FILTER (WHERE rn <= 20) END AS last_20_instalment_paid_late_in_days_iqr,
    CAST(coalesce(sum(instalment_paid_over_amount) FILTER (WHERE rn <= 20), 0) AS DOUBLE) AS last_20_instalment_paid_over_amount_sum,
    avg(instalment_paid_over_amount) FILTER (WHERE rn <= 20) AS last_20_instalment_paid_over_amount_mean,
    CAST(max(instalment_paid_over_amount) FILTER (WHERE rn <= 20) AS DOUBLE) AS last_20_instalment_paid_over_amount_max,
    CAST(min(instalment_paid_over_amount) FILTER (WHERE rn <= 20) AS DOUBLE) AS last_20_instalment_paid_over_amount_min,
    stddev_samp(instalment_paid_over_amount) FILTER (WHERE rn <= 20) AS last_20_instalment_paid_over_amount_std,
    quantile_cont(instalment_paid_over_amount, 0.5) FILTER (WHERE rn <= 20) AS last_20_instalment_paid_over_amount_median,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 20) = count(*) FILTER (WHERE rn <= 20)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 20) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 20) THEN NULL WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 20) = 2 THEN 0.0 ELSE skewness(instalment_paid_over_amount) FILTER (WHERE rn <= 20) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 20) - 2) / sqrt(count(instalment_paid_over_amount) FILTER (WHERE rn <= 20) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 20) - 1)) END AS last_20_instalment_paid_over_amount_skew,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 20) = count(*) FILTER (WHERE rn <= 20)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 20) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 20) THEN NULL ELSE kurtosis_pop(instalment_paid_over_amount) FILTER (WHERE rn <= 20) END AS last_20_instalment_paid_over_amount_kurt,
    CASE WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 20) = count(*) FILTER (WHERE rn <= 20) THEN quantile_cont(instalment_paid_over_amount, 0.75) FILTER (WHERE rn <= 20) - quantile_cont(instalment_paid_over_amount, 0.25) FILTER (WHERE rn <= 20) END AS last_20_instalment_paid_over_amount_iqr,
    CAST(count(instalment_paid_late) FILTER (WHERE rn <= 20) AS DOUBLE) AS last_20_instalment_paid_late_count,
    avg(instalment_paid_late) FILTER (WHERE rn <= 20) AS last_20_instalment_paid_late_mean,
    CAST(count(instalment_paid_over) FILTER (WHERE rn <= 20) AS DOUBLE) AS last_20_instalment_paid_over_count,
    avg(instalment_paid_over) FILTER (WHERE rn <= 20) AS last_20_instalment_paid_over_mean,
    CAST(coalesce(sum(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50), 0) AS DOUBLE) AS last_50_NUM_INSTALMENT_VERSION_sum,
    avg(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) AS last_50_NUM_INSTALMENT_VERSION_mean,
    CAST(max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) AS DOUBLE) AS last_50_NUM_INSTALMENT_VERSION_max,
    CAST(min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) AS DOUBLE) AS last_50_NUM_INSTALMENT_VERSION_min,
    stddev_samp(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) AS last_50_NUM_INSTALMENT_VERSION_std,
    quantile_cont(NUM_INSTALMENT_VERSION, 0.5) FILTER (WHERE rn <= 50) AS last_50_NUM_INSTALMENT_VERSION_median,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) = count(*) FILTER (WHERE rn <= 50)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) THEN NULL WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) = 2 THEN 0.0 ELSE skewness(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) - 2) / sqrt(count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) - 1)) END AS last_50_NUM_INSTALMENT_VERSION_skew,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) = count(*) FILTER (WHERE rn <= 50)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) THEN NULL ELSE kurtosis_pop(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) END AS last_50_NUM_INSTALMENT_VERSION_kurt,
    CASE WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 50) = count(*) FILTER (WHERE rn <= 50) THEN quantile_cont(NUM_INSTALMENT_VERSION, 0.75) FILTER (WHERE rn <= 50) - quantile_cont(NUM_INSTALMENT_VERSION, 0.25) FILTER (WHERE rn <= 50) END AS last_50_NUM_INSTALMENT_VERSION_iqr,
    CAST(coalesce(sum(instalment_paid_late_in_days) FILTER (WHERE rn <= 50), 0) AS DOUBLE) AS last_50_instalment_paid_late_in_days_sum,
    avg(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) AS last_50_instalment_paid_late_in_days_mean,
    CAST(max(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) AS DOUBLE) AS last_50_instalment_paid_late_in_days_max,
    CAST(min(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) AS DOUBLE) AS last_50_instalment_paid_late_in_days_min,
    stddev_samp(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) AS last_50_instalment_paid_late_in_days_std,
    quantile_cont(instalment_paid_late_in_days, 0.5) FILTER (WHERE rn <= 50) AS last_50_instalment_paid_late_in_days_median,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) = count(*) FILTER (WHERE rn <= 50)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) THEN NULL WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) = 2 THEN 0.0 ELSE skewness(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) - 2) / sqrt(count(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) - 1)) END AS last_50_instalment_paid_late_in_days_skew,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) = count(*) FILTER (WHERE rn <= 50)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) THEN NULL ELSE kurtosis_pop(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) END AS last_50_instalment_paid_late_in_days_kurt,
    CASE WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 50) = count(*) FILTER (WHERE rn <= 50) THEN quantile_cont(instalment_paid_late_in_days, 0.75) FILTER (WHERE rn <= 50) - quantile_cont(instalment_paid_late_in_days, 0.25) FILTER (WHERE rn <= 50) END AS last_50_instalment_paid_late_in_days_iqr,
    CAST(coalesce(sum(instalment_paid_over_amount) FILTER (WHERE rn <= 50), 0) AS DOUBLE) AS last_50_instalment_paid_over_amount_sum,
    avg(instalment_paid_over_amount) FILTER (WHERE rn <= 50) AS last_50_instalment_paid_over_amount_mean,
    CAST(max(instalment_paid_over_amount) FILTER (WHERE rn <= 50) AS DOUBLE) AS last_50_instalment_paid_over_amount_max,
    CAST(min(instalment_paid_over_amount) FILTER (WHERE rn <= 50) AS DOUBLE) AS last_50_instalment_paid_over_amount_min,
    stddev_samp(instalment_paid_over_amount) FILTER (WHERE rn <= 50) AS last_50_instalment_paid_over_amount_std,
    quantile_cont(instalment_paid_over_amount, 0.5) FILTER (WHERE rn <= 50) AS last_50_instalment_paid_over_amount_median,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 50) = count(*) FILTER (WHERE rn <= 50)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 50) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 50) THEN NULL WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 50) = 2 THEN 0.0 ELSE skewness(instalment_paid_over_amount) FILTER (WHERE rn <= 50) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 50) - 2) / sqrt(count(instalment_paid_over_amount) FILTER (WHERE rn <= 50) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 50) - 1)) END AS last_50_instalment_paid_over_amount_skew,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 50) = count(*) FILTER (WHERE rn <= 50)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 50) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 50) THEN NULL ELSE kurtosis_pop(instalment_paid_over_amount) FILTER (WHERE rn <= 50) END AS last_50_instalment_paid_over_amount_kurt,
    CASE WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 50) = count(*) FILTER (WHERE rn <= 50) THEN quantile_cont(instalment_paid_over_amount, 0.75) FILTER (WHERE rn <= 50) - quantile_cont(instalment_paid_over_amount, 0.25) FILTER (WHERE rn <= 50) END AS last_50_instalment_paid_over_amount_iqr,
    CAST(count(instalment_paid_late) FILTER (WHERE rn <= 50) AS DOUBLE) AS last_50_instalment_paid_late_count,
    avg(instalment_paid_late) FILTER (WHERE rn <= 50) AS last_50_instalment_paid_late_mean,
    CAST(count(instalment_paid_over) FILTER (WHERE rn <= 50) AS DOUBLE) AS last_50_instalment_paid_over_count,
    avg(instalment_paid_over) FILTER (WHERE rn <= 50) AS last_50_instalment_paid_over_mean,
    CAST(coalesce(sum(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100), 0) AS DOUBLE) AS last_100_NUM_INSTALMENT_VERSION_sum,
    avg(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) AS last_100_NUM_INSTALMENT_VERSION_mean,
    CAST(max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) AS DOUBLE) AS last_100_NUM_INSTALMENT_VERSION_max,
    CAST(min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) AS DOUBLE) AS last_100_NUM_INSTALMENT_VERSION_min,
    stddev_samp(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) AS last_100_NUM_INSTALMENT_VERSION_std,
    quantile_cont(NUM_INSTALMENT_VERSION, 0.5) FILTER (WHERE rn <= 100) AS last_100_NUM_INSTALMENT_VERSION_median,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) = count(*) FILTER (WHERE rn <= 100)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) THEN NULL WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) = 2 THEN 0.0 ELSE skewness(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) - 2) / sqrt(count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) * (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) - 1)) END AS last_100_NUM_INSTALMENT_VERSION_skew,
    CASE WHEN NOT (count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) = count(*) FILTER (WHERE rn <= 100)) OR max(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) = min(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) THEN NULL ELSE kurtosis_pop(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) END AS last_100_NUM_INSTALMENT_VERSION_kurt,
    CASE WHEN count(NUM_INSTALMENT_VERSION) FILTER (WHERE rn <= 100) = count(*) FILTER (WHERE rn <= 100) THEN quantile_cont(NUM_INSTALMENT_VERSION, 0.75) FILTER (WHERE rn <= 100) - quantile_cont(NUM_INSTALMENT_VERSION, 0.25) FILTER (WHERE rn <= 100) END AS last_100_NUM_INSTALMENT_VERSION_iqr,
    CAST(coalesce(sum(instalment_paid_late_in_days) FILTER (WHERE rn <= 100), 0) AS DOUBLE) AS last_100_instalment_paid_late_in_days_sum,
    avg(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) AS last_100_instalment_paid_late_in_days_mean,
    CAST(max(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) AS DOUBLE) AS last_100_instalment_paid_late_in_days_max,
    CAST(min(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) AS DOUBLE) AS last_100_instalment_paid_late_in_days_min,
    stddev_samp(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) AS last_100_instalment_paid_late_in_days_std,
    quantile_cont(instalment_paid_late_in_days, 0.5) FILTER (WHERE rn <= 100) AS last_100_instalment_paid_late_in_days_median,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) = count(*) FILTER (WHERE rn <= 100)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) THEN NULL WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) = 2 THEN 0.0 ELSE skewness(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) - 2) / sqrt(count(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) * (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) - 1)) END AS last_100_instalment_paid_late_in_days_skew,
    CASE WHEN NOT (count(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) = count(*) FILTER (WHERE rn <= 100)) OR max(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) = min(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) THEN NULL ELSE kurtosis_pop(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) END AS last_100_instalment_paid_late_in_days_kurt,
    CASE WHEN count(instalment_paid_late_in_days) FILTER (WHERE rn <= 100) = count(*) FILTER (WHERE rn <= 100) THEN quantile_cont(instalment_paid_late_in_days, 0.75) FILTER (WHERE rn <= 100) - quantile_cont(instalment_paid_late_in_days, 0.25) FILTER (WHERE rn <= 100) END AS last_100_instalment_paid_late_in_days_iqr,
    CAST(coalesce(sum(instalment_paid_over_amount) FILTER (WHERE rn <= 100), 0) AS DOUBLE) AS last_100_instalment_paid_over_amount_sum,
    avg(instalment_paid_over_amount) FILTER (WHERE rn <= 100) AS last_100_instalment_paid_over_amount_mean,
    CAST(max(instalment_paid_over_amount) FILTER (WHERE rn <= 100) AS DOUBLE) AS last_100_instalment_paid_over_amount_max,
    CAST(min(instalment_paid_over_amount) FILTER (WHERE rn <= 100) AS DOUBLE) AS last_100_instalment_paid_over_amount_min,
    stddev_samp(instalment_paid_over_amount) FILTER (WHERE rn <= 100) AS last_100_instalment_paid_over_amount_std,
    quantile_cont(instalment_paid_over_amount, 0.5) FILTER (WHERE rn <= 100) AS last_100_instalment_paid_over_amount_median,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 100) = count(*) FILTER (WHERE rn <= 100)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 100) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 100) THEN NULL WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 100) = 2 THEN 0.0 ELSE skewness(instalment_paid_over_amount) FILTER (WHERE rn <= 100) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 100) - 2) / sqrt(count(instalment_paid_over_amount) FILTER (WHERE rn <= 100) * (count(instalment_paid_over_amount) FILTER (WHERE rn <= 100) - 1)) END AS last_100_instalment_paid_over_amount_skew,
    CASE WHEN NOT (count(instalment_paid_over_amount) FILTER (WHERE rn <= 100) = count(*) FILTER (WHERE rn <= 100)) OR max(instalment_paid_over_amount) FILTER (WHERE rn <= 100) = min(instalment_paid_over_amount) FILTER (WHERE rn <= 100) THEN NULL ELSE kurtosis_pop(instalment_paid_over_amount) FILTER (WHERE rn <= 100) END AS last_100_instalment_paid_over_amount_kurt,
    CASE WHEN count(instalment_paid_over_amount) FILTER (WHERE rn <= 100) = count(*) FILTER (WHERE rn <= 100) THEN quantile_cont(instalment_paid_over_amount, 0.75) FILTER (WHERE rn <= 100) - quantile_cont(instalment_paid_over_amount, 0.25) FILTER (WHERE rn <= 100) END AS last_100_instalment_paid_over_amount_iqr,
    CAST(count(instalment_paid_late) FILTER (WHERE rn <= 100) AS DOUBLE) AS last_100_instalment_paid_late_count,
    avg(instalment_paid_late) FILTER (WHERE rn <= 100) AS last_100_instalment_paid_late_mean,
    CAST(count(instalment_paid_over) FILTER (WHERE rn <= 100) AS DOUBLE) AS last_100_instalment_paid_over_count,
    avg(instalment_paid_over) FILTER (WHERE rn <= 100) AS last_100_instalment_paid_over_mean
FROM g
GROUP BY SK_ID_CURR
