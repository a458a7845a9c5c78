-- Row statistics across every value feature column, both splits.
WITH stacked AS (
    SELECT 'train' AS split, * EXCLUDE (target) FROM value_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM value_test
), cells AS (
    SELECT * FROM stacked UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ID, split))))
)
SELECT ID, split,
       avg(v) FILTER (WHERE v <> 0) AS nz_mean, max(v) FILTER (WHERE v <> 0) AS nz_max,
       min(v) FILTER (WHERE v <> 0) AS nz_min, CAST(count(*) FILTER (WHERE v = 0) AS DOUBLE) AS ez,
       avg(v) AS mean, max(v) AS max, min(v) AS min
FROM cells GROUP BY ID, split
