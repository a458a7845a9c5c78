-- Training feature columns whose non-null values are one distinct value.
WITH cells AS (
    SELECT * FROM value_train UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ID, target))))
)
SELECT column_name AS "column" FROM cells GROUP BY column_name HAVING count(v) > 0 AND min(v) = max(v)
