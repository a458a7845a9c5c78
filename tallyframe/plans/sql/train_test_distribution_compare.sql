-- Train and test shares per shared equal-width bin (20 bins over both splits) of each numeric column.
WITH cells AS (
    SELECT 'train' AS split, "column", value FROM (
        SELECT * EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE,
                          OCCUPATION_TYPE, ORGANIZATION_TYPE) FROM application_train
    ) UNPIVOT (value FOR "column" IN (COLUMNS(*)))
    UNION ALL
    SELECT 'test' AS split, "column", value FROM (
        SELECT * EXCLUDE (SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE,
                          OCCUPATION_TYPE, ORGANIZATION_TYPE) FROM application_test
    ) UNPIVOT (value FOR "column" IN (COLUMNS(*)))
), r AS (
    SELECT "column", min(value) AS lo, max(value) AS hi FROM cells GROUP BY "column"
), b AS (
    SELECT c.split, c."column",
           CASE WHEN r.hi = r.lo THEN 0
                ELSE least(greatest(CAST(floor((c.value - r.lo) / ((r.hi - r.lo) / 20)) AS INTEGER), 0), 19) END AS bin
    FROM cells c JOIN r USING ("column")
), counts AS (
    SELECT "column", bin, count(*) FILTER (WHERE split = 'train') AS ct, count(*) FILTER (WHERE split = 'test') AS cs
    FROM b GROUP BY "column", bin
), totals AS (
    SELECT "column", count(*) FILTER (WHERE split = 'train') AS nt, count(*) FILTER (WHERE split = 'test') AS ns
    FROM b GROUP BY "column"
)
SELECT c."column", CAST(c.bin AS INTEGER) AS bin,
       CASE WHEN t.nt > 0 THEN c.ct / t.nt END AS train_share,
       CASE WHEN t.ns > 0 THEN c.cs / t.ns END AS test_share,
       abs(CASE WHEN t.nt > 0 THEN c.ct / t.nt END - CASE WHEN t.ns > 0 THEN c.cs / t.ns END) AS abs_gap
FROM counts c JOIN totals t USING ("column")
