-- Fitted 0/1 codes of string columns with at most two training values (NULL counted), and their use per split.
WITH tr AS (
    SELECT * FROM (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE, OCCUPATION_TYPE,
                          ORGANIZATION_TYPE FROM application_train)
    UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
), te AS (
    SELECT * FROM (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE, OCCUPATION_TYPE,
                          ORGANIZATION_TYPE FROM application_test)
    UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
), vocab AS (
    SELECT "column", value, count(*) AS train_rows FROM tr GROUP BY "column", value
), two_valued AS (
    SELECT "column" FROM vocab GROUP BY "column" HAVING count(*) <= 2
), coded AS (
    SELECT v."column", v.value, v.train_rows,
           CAST(row_number() OVER (PARTITION BY v."column" ORDER BY v.value NULLS FIRST) - 1 AS INTEGER) AS code
    FROM vocab v JOIN two_valued b USING ("column")
), test_counts AS (
    SELECT "column", value, count(*) AS n FROM te GROUP BY "column", value
)
SELECT c."column", c.value, c.code, c.train_rows, coalesce(t.n, 0) AS test_rows
FROM coded c LEFT JOIN test_counts t ON t."column" = c."column" AND t.value IS NOT DISTINCT FROM c.value
