-- Equal and close-from-below counts against the target for columns surviving the constant and duplicate screens.
WITH cells AS (
    SELECT ID, target, column_name, v
    FROM value_train UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ID, target))))
), pos AS (
    SELECT column_name, ordinal_position AS pos FROM information_schema.columns WHERE table_name = 'value_train'
), stats AS (
    SELECT column_name, count(v) AS nn, count(*) AS n, min(v) AS lo, max(v) AS hi FROM cells GROUP BY column_name
), non_constant AS (
    SELECT s.column_name, p.pos, s.nn = s.n AS complete FROM stats s JOIN pos p USING (column_name)
    WHERE NOT (s.nn > 0 AND s.lo = s.hi)
), duplicates AS (
    SELECT b.column_name
    FROM cells a JOIN cells b ON a.ID = b.ID
    JOIN non_constant ka ON ka.column_name = a.column_name AND ka.complete
    JOIN non_constant kb ON kb.column_name = b.column_name AND kb.complete
    WHERE ka.pos < kb.pos
    GROUP BY a.column_name, b.column_name
    HAVING count(*) FILTER (WHERE a.v = b.v) = count(*)
), survivors AS (
    SELECT column_name FROM non_constant WHERE column_name NOT IN (SELECT column_name FROM duplicates)
), counts AS (
    SELECT c.column_name AS "column",
           count(*) FILTER (WHERE c.v = c.target) AS equal,
           count(*) FILTER (WHERE (c.v - c.target) / nullif(c.target, 0) < 0.05) AS close
    FROM cells c JOIN survivors s USING (column_name)
    GROUP BY c.column_name
)
SELECT "column", equal, close, equal > 30 AND close > 3500 AS kept FROM counts
