-- The bureau rollup left-joined onto both application splits; applicants without bureau rows get NULLs.
WITH r AS (
    SELECT
        SK_ID_CURR,
        count(CREDIT_TYPE) AS bureau_count_CREDIT_TYPE,
        count(*) AS bureau_size,
        CAST(avg(AMT_ANNUITY) AS DOUBLE) AS bureau_mean_AMT_ANNUITY,
        CAST(avg(AMT_CREDIT_SUM) AS DOUBLE) AS bureau_mean_AMT_CREDIT_SUM,
        CAST(avg(AMT_CREDIT_SUM_DEBT) AS DOUBLE) AS bureau_mean_AMT_CREDIT_SUM_DEBT,
        CAST(avg(AMT_CREDIT_SUM_LIMIT) AS DOUBLE) AS bureau_mean_AMT_CREDIT_SUM_LIMIT,
        CAST(avg(AMT_CREDIT_SUM_OVERDUE) AS DOUBLE) AS bureau_mean_AMT_CREDIT_SUM_OVERDUE,
        CAST(avg(AMT_CREDIT_MAX_OVERDUE) AS DOUBLE) AS bureau_mean_AMT_CREDIT_MAX_OVERDUE,
        CAST(avg(CNT_CREDIT_PROLONG) AS DOUBLE) AS bureau_mean_CNT_CREDIT_PROLONG,
        CAST(avg(CREDIT_DAY_OVERDUE) AS DOUBLE) AS bureau_mean_CREDIT_DAY_OVERDUE,
        CAST(avg(DAYS_CREDIT) AS DOUBLE) AS bureau_mean_DAYS_CREDIT,
        CAST(avg(DAYS_CREDIT_ENDDATE) AS DOUBLE) AS bureau_mean_DAYS_CREDIT_ENDDATE,
        CAST(avg(DAYS_CREDIT_UPDATE) AS DOUBLE) AS bureau_mean_DAYS_CREDIT_UPDATE,
        CAST(min(AMT_ANNUITY) AS DOUBLE) AS bureau_min_AMT_ANNUITY,
        CAST(min(AMT_CREDIT_SUM) AS DOUBLE) AS bureau_min_AMT_CREDIT_SUM,
        CAST(min(AMT_CREDIT_SUM_DEBT) AS DOUBLE) AS bureau_min_AMT_CREDIT_SUM_DEBT,
        CAST(min(AMT_CREDIT_SUM_LIMIT) AS DOUBLE) AS bureau_min_AMT_CREDIT_SUM_LIMIT,
        CAST(min(AMT_CREDIT_SUM_OVERDUE) AS DOUBLE) AS bureau_min_AMT_CREDIT_SUM_OVERDUE,
        CAST(min(AMT_CREDIT_MAX_OVERDUE) AS DOUBLE) AS bureau_min_AMT_CREDIT_MAX_OVERDUE,
        CAST(min(CNT_CREDIT_PROLONG) AS DOUBLE) AS bureau_min_CNT_CREDIT_PROLONG,
        CAST(min(CREDIT_DAY_OVERDUE) AS DOUBLE) AS bureau_min_CREDIT_DAY_OVERDUE,
        CAST(min(DAYS_CREDIT) AS DOUBLE) AS bureau_min_DAYS_CREDIT,
        CAST(min(DAYS_CREDIT_ENDDATE) AS DOUBLE) AS bureau_min_DAYS_CREDIT_ENDDATE,
        CAST(min(DAYS_CREDIT_UPDATE) AS DOUBLE) AS bureau_min_DAYS_CREDIT_UPDATE,
        CAST(max(AMT_ANNUITY) AS DOUBLE) AS bureau_max_AMT_ANNUITY,
        CAST(max(AMT_CREDIT_SUM) AS DOUBLE) AS bureau_max_AMT_CREDIT_SUM,
        CAST(max(AMT_CREDIT_SUM_DEBT) AS DOUBLE) AS bureau_max_AMT_CREDIT_SUM_DEBT,
        CAST(max(AMT_CREDIT_SUM_LIMIT) AS DOUBLE) AS bureau_max_AMT_CREDIT_SUM_LIMIT,
        CAST(max(AMT_CREDIT_SUM_OVERDUE) AS DOUBLE) AS bureau_max_AMT_CREDIT_SUM_OVERDUE,
        CAST(max(AMT_CREDIT_MAX_OVERDUE) AS DOUBLE) AS bureau_max_AMT_CREDIT_MAX_OVERDUE,
        CAST(max(CNT_CREDIT_PROLONG) AS DOUBLE) AS bureau_max_CNT_CREDIT_PROLONG,
        CAST(max(CREDIT_DAY_OVERDUE) AS DOUBLE) AS bureau_max_CREDIT_DAY_OVERDUE,
        CAST(max(DAYS_CREDIT) AS DOUBLE) AS bureau_max_DAYS_CREDIT,
        CAST(max(DAYS_CREDIT_ENDDATE) AS DOUBLE) AS bureau_max_DAYS_CREDIT_ENDDATE,
        CAST(max(DAYS_CREDIT_UPDATE) AS DOUBLE) AS bureau_max_DAYS_CREDIT_UPDATE,
        CAST(coalesce(sum(AMT_ANNUITY), 0) AS DOUBLE) AS bureau_sum_AMT_ANNUITY,
        CAST(coalesce(sum(AMT_CREDIT_SUM), 0) AS DOUBLE) AS bureau_sum_AMT_CREDIT_SUM,
        CAST(coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS DOUBLE) AS bureau_sum_AMT_CREDIT_SUM_DEBT,
        CAST(coalesce(sum(AMT_CREDIT_SUM_LIMIT), 0) AS DOUBLE) AS bureau_sum_AMT_CREDIT_SUM_LIMIT,
        CAST(coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0) AS DOUBLE) AS bureau_sum_AMT_CREDIT_SUM_OVERDUE,
        CAST(coalesce(sum(AMT_CREDIT_MAX_OVERDUE), 0) AS DOUBLE) AS bureau_sum_AMT_CREDIT_MAX_OVERDUE,
        CAST(coalesce(sum(CNT_CREDIT_PROLONG), 0) AS DOUBLE) AS bureau_sum_CNT_CREDIT_PROLONG,
        CAST(coalesce(sum(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS bureau_sum_CREDIT_DAY_OVERDUE,
        CAST(coalesce(sum(DAYS_CREDIT), 0) AS DOUBLE) AS bureau_sum_DAYS_CREDIT,
        CAST(coalesce(sum(DAYS_CREDIT_ENDDATE), 0) AS DOUBLE) AS bureau_sum_DAYS_CREDIT_ENDDATE,
        CAST(coalesce(sum(DAYS_CREDIT_UPDATE), 0) AS DOUBLE) AS bureau_sum_DAYS_CREDIT_UPDATE,
        CAST(var_samp(AMT_ANNUITY) AS DOUBLE) AS bureau_var_AMT_ANNUITY,
        CAST(var_samp(AMT_CREDIT_SUM) AS DOUBLE) AS bureau_var_AMT_CREDIT_SUM,
        CAST(var_samp(AMT_CREDIT_SUM_DEBT) AS DOUBLE) AS bureau_var_AMT_CREDIT_SUM_DEBT,
        CAST(var_samp(AMT_CREDIT_SUM_LIMIT) AS DOUBLE) AS bureau_var_AMT_CREDIT_SUM_LIMIT,
        CAST(var_samp(AMT_CREDIT_SUM_OVERDUE) AS DOUBLE) AS bureau_var_AMT_CREDIT_SUM_OVERDUE,
        CAST(var_samp(AMT_CREDIT_MAX_OVERDUE) AS DOUBLE) AS bureau_var_AMT_CREDIT_MAX_OVERDUE,
        CAST(var_samp(CNT_CREDIT_PROLONG) AS DOUBLE) AS bureau_var_CNT_CREDIT_PROLONG,
        CAST(var_samp(CREDIT_DAY_OVERDUE) AS DOUBLE) AS bureau_var_CREDIT_DAY_OVERDUE,
        CAST(var_samp(DAYS_CREDIT) AS DOUBLE) AS bureau_var_DAYS_CREDIT,
        CAST(var_samp(DAYS_CREDIT_ENDDATE) AS DOUBLE) AS bureau_var_DAYS_CREDIT_ENDDATE,
        CAST(var_samp(DAYS_CREDIT_UPDATE) AS DOUBLE) AS bureau_var_DAYS_CREDIT_UPDATE
    FROM bureau
    GROUP BY SK_ID_CURR
), apps AS (
    SELECT SK_ID_CURR, 'train' AS split FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, 'test' AS split FROM application_test
)
SELECT a.SK_ID_CURR, a.split, r.* EXCLUDE (SK_ID_CURR)
FROM apps a LEFT JOIN r USING (SK_ID_CURR)
