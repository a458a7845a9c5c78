-- Fifty equal-width bins per numeric training column (and TARGET) over its own non-null range.
WITH cells AS (
    SELECT "column", value FROM (
        SELECT * EXCLUDE (SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE,
                          OCCUPATION_TYPE, ORGANIZATION_TYPE)
        FROM application_train
    ) UNPIVOT (value FOR "column" IN (COLUMNS(*)))
), r AS (
    SELECT "column", min(value) AS lo, max(value) AS hi FROM cells GROUP BY "column"
), b AS (
    SELECT c."column", r.lo, r.hi,
           CASE WHEN r.hi = r.lo THEN 0
                ELSE least(greatest(CAST(floor((c.value - r.lo) / ((r.hi - r.lo) / 50)) AS INTEGER), 0), 49) END AS bin
    FROM cells c JOIN r USING ("column")
)
SELECT "column", CAST(bin AS INTEGER) AS bin,
       lo + bin * ((hi - lo) / 50) AS lower,
       lo + bin * ((hi - lo) / 50) + (hi - lo) / 50 AS upper,
       count(*) AS count
FROM b GROUP BY "column", bin, lo, hi
