-- Shared-bin histograms per split for numeric application columns and TARGET; frequencies for strings.
WITH nums AS (
    SELECT 'train' AS split, "column", value FROM (
        SELECT * EXCLUDE (SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE,
                          OCCUPATION_TYPE, ORGANIZATION_TYPE) FROM application_train
    ) UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
    UNION ALL
    SELECT 'test' AS split, "column", value FROM (
        SELECT * EXCLUDE (SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE,
                          OCCUPATION_TYPE, ORGANIZATION_TYPE) FROM application_test
    ) UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
), r AS (
    SELECT "column", min(value) AS lo, max(value) AS hi FROM nums GROUP BY "column"
), b AS (
    SELECT n.split, n."column", r.lo, r.hi,
           CASE WHEN n.value IS NULL THEN NULL WHEN r.hi = r.lo THEN 0
                ELSE least(greatest(CAST(floor((n.value - r.lo) / ((r.hi - r.lo) / 50)) AS INTEGER), 0), 49) END AS bin
    FROM nums n LEFT JOIN r USING ("column")
), strs AS (
    SELECT 'train' AS split, "column", value FROM (
        SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE
        FROM application_train
    ) UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
    UNION ALL
    SELECT 'test' AS split, "column", value FROM (
        SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE
        FROM application_test
    ) UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
)
SELECT "column", split, CAST(bin AS INTEGER) AS bin, CAST(NULL AS VARCHAR) AS value,
       CASE WHEN bin IS NOT NULL THEN lo + bin * ((hi - lo) / 50) END AS lower,
       CASE WHEN bin IS NOT NULL THEN lo + bin * ((hi - lo) / 50) + (hi - lo) / 50 END AS upper,
       count(*) AS count
FROM b GROUP BY "column", split, bin, lo, hi
UNION ALL
SELECT "column", split, CAST(NULL AS INTEGER), value, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), count(*)
FROM strs GROUP BY "column", split, value
