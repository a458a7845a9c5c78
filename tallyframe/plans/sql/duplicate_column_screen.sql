-- Training feature columns equal row for row to an earlier non-constant column, with the earliest one.
WITH cells AS (
    SELECT ID, column_name, v
    FROM value_train UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ID, target))))
), pos AS (
    SELECT column_name, ordinal_position AS pos FROM information_schema.columns WHERE table_name = 'value_train'
), stats AS (
    SELECT column_name, count(v) AS nn, count(*) AS n, min(v) AS lo, max(v) AS hi FROM cells GROUP BY column_name
), candidates AS (
    SELECT s.column_name, p.pos FROM stats s JOIN pos p USING (column_name)
    WHERE NOT (s.nn > 0 AND s.lo = s.hi) AND s.nn = s.n
), equal_pairs AS (
    SELECT a.column_name AS kept, b.column_name AS "column", ka.pos AS kept_pos
    FROM cells a JOIN cells b ON a.ID = b.ID
    JOIN candidates ka ON ka.column_name = a.column_name
    JOIN candidates kb ON kb.column_name = b.column_name
    WHERE ka.pos < kb.pos
    GROUP BY a.column_name, b.column_name, ka.pos
    HAVING count(*) FILTER (WHERE a.v = b.v) = count(*)
)
SELECT "column", arg_min(kept, kept_pos) AS kept FROM equal_pairs GROUP BY "column"
