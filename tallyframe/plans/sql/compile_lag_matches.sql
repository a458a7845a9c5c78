-- Per row, the recovered value of the smallest lag with a non-zero value.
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
    SELECT ID, split, CAST(min(lag) FILTER (WHERE recovered <> 0) AS INTEGER) AS first_lag,
           coalesce(arg_min(recovered, lag) FILTER (WHERE recovered <> 0), 0.0) AS compiled
    FROM per_lag GROUP BY ID, split
)
SELECT ID, split, first_lag, compiled FROM comp
