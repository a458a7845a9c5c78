-- ROC AUC of each numeric training column as a score for TARGET, ties counting half (average ranks).
WITH cells AS (
    SELECT TARGET, "column", value FROM (
        SELECT * EXCLUDE (SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE,
                          OCCUPATION_TYPE, ORGANIZATION_TYPE)
        FROM application_train
    ) UNPIVOT (value FOR "column" IN (COLUMNS(* EXCLUDE (TARGET))))
), ranked AS (
    SELECT "column", TARGET,
           rank() OVER (PARTITION BY "column" ORDER BY value) + (count(*) OVER (PARTITION BY "column", value) - 1) / 2.0 AS r
    FROM cells
), s AS (
    SELECT "column", count(*) AS n, count(*) FILTER (WHERE TARGET = 1) AS p, count(*) FILTER (WHERE TARGET <> 1) AS q,
           sum(r) FILTER (WHERE TARGET = 1) AS rp
    FROM ranked GROUP BY "column"
)
SELECT "column", n AS rows_used,
       CASE WHEN p > 0 AND q > 0 THEN (rp - p * (p + 1) / 2.0) / (p * q) END AS auc
FROM s
