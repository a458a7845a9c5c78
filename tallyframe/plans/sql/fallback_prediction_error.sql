-- Error of the non-zero log-mean fallback against the training target.
WITH stacked AS (
    SELECT 'train' AS split, * EXCLUDE (target) FROM value_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM value_test
), cells AS (
    SELECT * FROM stacked UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ID, split))))
),
fallback AS (
    SELECT ID, split, exp(avg(ln(1 + v)) FILTER (WHERE v <> 0)) - 1 AS fallback
    FROM cells GROUP BY ID, split
), e AS (
    SELECT power(ln(1 + t.target) - ln(1 + f.fallback), 2) AS err
    FROM fallback f JOIN value_train t USING (ID)
    WHERE f.split = 'train' AND f.fallback IS NOT NULL
)
SELECT count(*) AS rows, -avg(err) AS neg_mse_log, avg(err) AS msle, sqrt(avg(err)) AS rmsle FROM e
