-- Frequencies of each string column's exact values per application split, NULL counted as a value.
WITH apps AS (
        SELECT 'train' AS split, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE,
               OCCUPATION_TYPE, ORGANIZATION_TYPE
        FROM application_train
        UNION ALL
        SELECT 'test' AS split, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE,
               OCCUPATION_TYPE, ORGANIZATION_TYPE
        FROM application_test
), cells AS (
    SELECT * FROM apps UNPIVOT INCLUDE NULLS (value FOR "column" IN (
        NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE))
)
SELECT "column", split, value, count(*) AS count
FROM cells
GROUP BY "column", split, value
