-- Recovered value over lags below 37 and one column per lag with zeros as NULL, both splits.
WITH stacked AS (
    SELECT 'train' AS split, * EXCLUDE (target) FROM value_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM value_test
), cells AS (
    SELECT * FROM stacked UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ID, split))))
),
groups AS (
    SELECT group_no, col_pos, column_name FROM column_groups WHERE column_name NOT IN ('', 'value_count')
), arrs AS (
    SELECT c.split, c.ID, g.group_no, list(c.v ORDER BY g.col_pos) AS a
    FROM cells c JOIN groups g USING (column_name)
    GROUP BY c.split, c.ID, g.group_no
), lags AS (
    SELECT range AS lag FROM range(0, 38)
), keys AS (
    SELECT a.split, a.ID, l.lag,
           list(list_slice(a.a, 1, len(a.a) - (l.lag + 2)) ORDER BY a.group_no) AS head,
           list(list_slice(a.a, l.lag + 3, len(a.a)) ORDER BY a.group_no) AS tail,
           max(CASE WHEN a.group_no = 0 THEN a.a[l.lag + 1] END) AS pred
    FROM arrs a, lags l
    GROUP BY a.split, a.ID, l.lag
), uh AS (
    SELECT split, lag, head AS key, any_value(ID) AS ID FROM keys GROUP BY split, lag, head HAVING count(*) = 1
), ut AS (
    SELECT split, lag, tail AS key, any_value(pred) AS pred FROM keys GROUP BY split, lag, tail HAVING count(*) = 1
), m AS (
    SELECT uh.split, uh.lag, uh.ID, ut.pred AS recovered FROM uh JOIN ut USING (split, lag, key)
), per_lag AS (
    SELECT k.ID, k.split, k.lag, coalesce(m.recovered, 0.0) AS recovered FROM keys k LEFT JOIN m USING (split, lag, ID)
),
comp AS (
    SELECT ID, split, CAST(min(lag) FILTER (WHERE recovered <> 0 AND lag < 37) AS INTEGER) AS first_lag,
           coalesce(arg_min(recovered, lag) FILTER (WHERE recovered <> 0 AND lag < 37), 0.0) AS compiled
    FROM per_lag GROUP BY ID, split
)
SELECT c.ID, c.split, c.compiled AS compiled_leak,
       max(CASE WHEN lag = 0 THEN nullif(recovered, 0.0) END) AS leaked_target_0,
       max(CASE WHEN lag = 1 THEN nullif(recovered, 0.0) END) AS leaked_target_1,
       max(CASE WHEN lag = 2 THEN nullif(recovered, 0.0) END) AS leaked_target_2,
       max(CASE WHEN lag = 3 THEN nullif(recovered, 0.0) END) AS leaked_target_3,
       max(CASE WHEN lag = 4 THEN nullif(recovered, 0.0) END) AS leaked_target_4,
       max(CASE WHEN lag = 5 THEN nullif(recovered, 0.0) END) AS leaked_target_5,
       max(CASE WHEN lag = 6 THEN nullif(recovered, 0.0) END) AS leaked_target_6,
       max(CASE WHEN lag = 7 THEN nullif(recovered, 0.0) END) AS leaked_target_7,
       max(CASE WHEN lag = 8 THEN nullif(recovered, 0.0) END) AS leaked_target_8,
       max(CASE WHEN lag = 9 THEN nullif(recovered, 0.0) END) AS leaked_target_9,
       max(CASE WHEN lag = 10 THEN nullif(recovered, 0.0) END) AS leaked_target_10,
       max(CASE WHEN lag = 11 THEN nullif(recovered, 0.0) END) AS leaked_target_11,
       max(CASE WHEN lag = 12 THEN nullif(recovered, 0.0) END) AS leaked_target_12,
       max(CASE WHEN lag = 13 THEN nullif(recovered, 0.0) END) AS leaked_target_13,
       max(CASE WHEN lag = 14 THEN nullif(recovered, 0.0) END) AS leaked_target_14,
       max(CASE WHEN lag = 15 THEN nullif(recovered, 0.0) END) AS leaked_target_15,
       max(CASE WHEN lag = 16 THEN nullif(recovered, 0.0) END) AS leaked_target_16,
       max(CASE WHEN lag = 17 THEN nullif(recovered, 0.0) END) AS leaked_target_17,
       max(CASE WHEN lag = 18 THEN nullif(recovered, 0.0) END) AS leaked_target_18,
       max(CASE WHEN lag = 19 THEN nullif(recovered, 0.0) END) AS leaked_target_19,
       max(CASE WHEN lag = 20 THEN nullif(recovered, 0.0) END) AS leaked_target_20,
       max(CASE WHEN lag = 21 THEN nullif(recovered, 0.0) END) AS leaked_target_21,
       max(CASE WHEN lag = 22 THEN nullif(recovered, 0.0) END) AS leaked_target_22,
       max(CASE WHEN lag = 23 THEN nullif(recovered, 0.0) END) AS leaked_target_23,
       max(CASE WHEN lag = 24 THEN nullif(recovered, 0.0) END) AS leaked_target_24,
       max(CASE WHEN lag = 25 THEN nullif(recovered, 0.0) END) AS leaked_target_25,
       max(CASE WHEN lag = 26 THEN nullif(recovered, 0.0) END) AS leaked_target_26,
       max(CASE WHEN lag = 27 THEN nullif(recovered, 0.0) END) AS leaked_target_27,
       max(CASE WHEN lag = 28 THEN nullif(recovered, 0.0) END) AS leaked_target_28,
       max(CASE WHEN lag = 29 THEN nullif(recovered, 0.0) END) AS leaked_target_29,
       max(CASE WHEN lag = 30 THEN nullif(recovered, 0.0) END) AS leaked_target_30,
       max(CASE WHEN lag = 31 THEN nullif(recovered, 0.0) END) AS leaked_target_31,
       max(CASE WHEN lag = 32 THEN nullif(recovered, 0.0) END) AS leaked_target_32,
       max(CASE WHEN lag = 33 THEN nullif(recovered, 0.0) END) AS leaked_target_33,
       max(CASE WHEN lag = 34 THEN nullif(recovered, 0.0) END) AS leaked_target_34,
       max(CASE WHEN lag = 35 THEN nullif(recovered, 0.0) END) AS leaked_target_35,
       max(CASE WHEN lag = 36 THEN nullif(recovered, 0.0) END) AS leaked_target_36
FROM comp c JOIN per_lag p ON p.ID = c.ID AND p.split = c.split
GROUP BY c.ID, c.split, c.compiled
