-- Per row: exp(mean of log(1 + x)) - 1 over non-zero cells.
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
)
SELECT ID, split, fallback FROM fallback
