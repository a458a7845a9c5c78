-- Least-squares slope over the newest 10, 50, 100 and 500 instalments, x = 0 at the newest row.
WITH g AS (
    SELECT SK_ID_CURR,
           DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS late,
           AMT_PAYMENT - AMT_INSTALMENT AS over,
           row_number() OVER (
               PARTITION BY SK_ID_CURR
               ORDER BY DAYS_INSTALMENT DESC NULLS LAST, SK_ID_PREV DESC NULLS LAST, NUM_INSTALMENT_NUMBER DESC NULLS LAST,
                        NUM_INSTALMENT_VERSION DESC NULLS LAST, DAYS_ENTRY_PAYMENT DESC NULLS LAST,
                        AMT_INSTALMENT DESC NULLS LAST, AMT_PAYMENT DESC NULLS LAST) AS rn
    FROM installments_payments
)
SELECT SK_ID_CURR,
    CASE WHEN count(late) FILTER (WHERE rn <= 10) <> count(*) FILTER (WHERE rn <= 10) THEN NULL
         WHEN count(*) FILTER (WHERE rn <= 10) = 1 THEN 0.0
         ELSE regr_slope(late, rn - 1) FILTER (WHERE rn <= 10) END AS "10_period_trend_instalment_paid_late_in_days",
    CASE WHEN count(over) FILTER (WHERE rn <= 10) <> count(*) FILTER (WHERE rn <= 10) THEN NULL
         WHEN count(*) FILTER (WHERE rn <= 10) = 1 THEN 0.0
         ELSE regr_slope(over, rn - 1) FILTER (WHERE rn <= 10) END AS "10_period_trend_instalment_paid_over_amount",
    CASE WHEN count(late) FILTER (WHERE rn <= 50) <> count(*) FILTER (WHERE rn <= 50) THEN NULL
         WHEN count(*) FILTER (WHERE rn <= 50) = 1 THEN 0.0
         ELSE regr_slope(late, rn - 1) FILTER (WHERE rn <= 50) END AS "50_period_trend_instalment_paid_late_in_days",
    CASE WHEN count(over) FILTER (WHERE rn <= 50) <> count(*) FILTER (WHERE rn <= 50) THEN NULL
         WHEN count(*) FILTER (WHERE rn <= 50) = 1 THEN 0.0
         ELSE regr_slope(over, rn - 1) FILTER (WHERE rn <= 50) END AS "50_period_trend_instalment_paid_over_amount",
    CASE WHEN count(late) FILTER (WHERE rn <= 100) <> count(*) FILTER (WHERE rn <= 100) THEN NULL
         WHEN count(*) FILTER (WHERE rn <= 100) = 1 THEN 0.0
         ELSE regr_slope(late, rn - 1) FILTER (WHERE rn <= 100) END AS "100_period_trend_instalment_paid_late_in_days",
    CASE WHEN count(over) FILTER (WHERE rn <= 100) <> count(*) FILTER (WHERE rn <= 100) THEN NULL
         WHEN count(*) FILTER (WHERE rn <= 100) = 1 THEN 0.0
         ELSE regr_slope(over, rn - 1) FILTER (WHERE rn <= 100) END AS "100_period_trend_instalment_paid_over_amount",
    CASE WHEN count(late) FILTER (WHERE rn <= 500) <> count(*) FILTER (WHERE rn <= 500) THEN NULL
         WHEN count(*) FILTER (WHERE rn <= 500) = 1 THEN 0.0
         ELSE regr_slope(late, rn - 1) FILTER (WHERE rn <= 500) END AS "500_period_trend_instalment_paid_late_in_days",
    CASE WHEN count(over) FILTER (WHERE rn <= 500) <> count(*) FILTER (WHERE rn <= 500) THEN NULL
         WHEN count(*) FILTER (WHERE rn <= 500) = 1 THEN 0.0
         ELSE regr_slope(over, rn - 1) FILTER (WHERE rn <= 500) END AS "500_period_trend_instalment_paid_over_amount"
FROM g
GROUP BY SK_ID_CURR
