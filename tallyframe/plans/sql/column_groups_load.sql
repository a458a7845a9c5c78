-- Ordered column-name lists per group, bookkeeping entries removed.
SELECT group_no, list(column_name ORDER BY col_pos) AS columns
FROM column_groups
WHERE column_name NOT IN ('', 'value_count')
GROUP BY group_no
