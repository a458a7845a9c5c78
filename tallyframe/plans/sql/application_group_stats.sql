-- Group statistics of the application recipes within each split, on every applicant row;
-- rows with a NULL group key get NULL statistics.
WITH apps AS (
    SELECT 'train' AS split, * EXCLUDE (TARGET) FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
), cleaned AS (
    SELECT * REPLACE (CAST(nullif(DAYS_EMPLOYED, 365243) AS DOUBLE) AS DAYS_EMPLOYED,
                      nullif(ORGANIZATION_TYPE, 'XNA') AS ORGANIZATION_TYPE)
    FROM apps
), g0 AS (
    SELECT split, CODE_GENDER, NAME_EDUCATION_TYPE, CAST(max(AMT_ANNUITY) AS DOUBLE) AS CODE_GENDER_NAME_EDUCATION_TYPE_max_AMT_ANNUITY, CAST(max(AMT_CREDIT) AS DOUBLE) AS CODE_GENDER_NAME_EDUCATION_TYPE_max_AMT_CREDIT, CAST(avg(EXT_SOURCE_1) AS DOUBLE) AS CODE_GENDER_NAME_EDUCATION_TYPE_mean_EXT_SOURCE_1, CAST(avg(EXT_SOURCE_2) AS DOUBLE) AS CODE_GENDER_NAME_EDUCATION_TYPE_mean_EXT_SOURCE_2, CAST(max(OWN_CAR_AGE) AS DOUBLE) AS CODE_GENDER_NAME_EDUCATION_TYPE_max_OWN_CAR_AGE, CAST(coalesce(sum(OWN_CAR_AGE), 0) AS DOUBLE) AS CODE_GENDER_NAME_EDUCATION_TYPE_sum_OWN_CAR_AGE
    FROM cleaned GROUP BY split, CODE_GENDER, NAME_EDUCATION_TYPE
),
g1 AS (
    SELECT split, CODE_GENDER, ORGANIZATION_TYPE, CAST(avg(AMT_ANNUITY) AS DOUBLE) AS CODE_GENDER_ORGANIZATION_TYPE_mean_AMT_ANNUITY, CAST(avg(AMT_INCOME_TOTAL) AS DOUBLE) AS CODE_GENDER_ORGANIZATION_TYPE_mean_AMT_INCOME_TOTAL, CAST(avg(DAYS_REGISTRATION) AS DOUBLE) AS CODE_GENDER_ORGANIZATION_TYPE_mean_DAYS_REGISTRATION, CAST(avg(EXT_SOURCE_1) AS DOUBLE) AS CODE_GENDER_ORGANIZATION_TYPE_mean_EXT_SOURCE_1
    FROM cleaned GROUP BY split, CODE_GENDER, ORGANIZATION_TYPE
),
g2 AS (
    SELECT split, CODE_GENDER, REG_CITY_NOT_WORK_CITY, CAST(avg(AMT_ANNUITY) AS DOUBLE) AS CODE_GENDER_REG_CITY_NOT_WORK_CITY_mean_AMT_ANNUITY, CAST(avg(CNT_CHILDREN) AS DOUBLE) AS CODE_GENDER_REG_CITY_NOT_WORK_CITY_mean_CNT_CHILDREN, CAST(avg(DAYS_ID_PUBLISH) AS DOUBLE) AS CODE_GENDER_REG_CITY_NOT_WORK_CITY_mean_DAYS_ID_PUBLISH
    FROM cleaned GROUP BY split, CODE_GENDER, REG_CITY_NOT_WORK_CITY
),
g3 AS (
    SELECT split, CODE_GENDER, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, REG_CITY_NOT_WORK_CITY, CAST(avg(EXT_SOURCE_1) AS DOUBLE) AS CODE_GENDER_NAME_EDUCATION_TYPE_OCCUPATION_TYPE_REG_CITY_NOT_WORK_CITY_mean_EXT_SOURCE_1, CAST(avg(EXT_SOURCE_2) AS DOUBLE) AS CODE_GENDER_NAME_EDUCATION_TYPE_OCCUPATION_TYPE_REG_CITY_NOT_WORK_CITY_mean_EXT_SOURCE_2
    FROM cleaned GROUP BY split, CODE_GENDER, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, REG_CITY_NOT_WORK_CITY
),
g4 AS (
    SELECT split, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, CAST(avg(AMT_CREDIT) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_AMT_CREDIT, CAST(avg(AMT_REQ_CREDIT_BUREAU_YEAR) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_AMT_REQ_CREDIT_BUREAU_YEAR, CAST(avg(APARTMENTS_AVG) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_APARTMENTS_AVG, CAST(avg(BASEMENTAREA_AVG) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_BASEMENTAREA_AVG, CAST(avg(EXT_SOURCE_1) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_EXT_SOURCE_1, CAST(avg(EXT_SOURCE_2) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_EXT_SOURCE_2, CAST(avg(EXT_SOURCE_3) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_EXT_SOURCE_3, CAST(avg(NONLIVINGAREA_AVG) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_NONLIVINGAREA_AVG, CAST(avg(OWN_CAR_AGE) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_OWN_CAR_AGE, CAST(avg(YEARS_BUILD_AVG) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_YEARS_BUILD_AVG
    FROM cleaned GROUP BY split, NAME_EDUCATION_TYPE, OCCUPATION_TYPE
),
g5 AS (
    SELECT split, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, REG_CITY_NOT_WORK_CITY, CAST(avg(ELEVATORS_AVG) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_REG_CITY_NOT_WORK_CITY_mean_ELEVATORS_AVG, CAST(avg(EXT_SOURCE_1) AS DOUBLE) AS NAME_EDUCATION_TYPE_OCCUPATION_TYPE_REG_CITY_NOT_WORK_CITY_mean_EXT_SOURCE_1
    FROM cleaned GROUP BY split, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, REG_CITY_NOT_WORK_CITY
),
g6 AS (
    SELECT split, OCCUPATION_TYPE, CAST(avg(AMT_ANNUITY) AS DOUBLE) AS OCCUPATION_TYPE_mean_AMT_ANNUITY, CAST(avg(CNT_CHILDREN) AS DOUBLE) AS OCCUPATION_TYPE_mean_CNT_CHILDREN, CAST(avg(CNT_FAM_MEMBERS) AS DOUBLE) AS OCCUPATION_TYPE_mean_CNT_FAM_MEMBERS, CAST(avg(DAYS_BIRTH) AS DOUBLE) AS OCCUPATION_TYPE_mean_DAYS_BIRTH, CAST(avg(DAYS_EMPLOYED) AS DOUBLE) AS OCCUPATION_TYPE_mean_DAYS_EMPLOYED, CAST(avg(DAYS_ID_PUBLISH) AS DOUBLE) AS OCCUPATION_TYPE_mean_DAYS_ID_PUBLISH, CAST(avg(DAYS_REGISTRATION) AS DOUBLE) AS OCCUPATION_TYPE_mean_DAYS_REGISTRATION, CAST(avg(EXT_SOURCE_1) AS DOUBLE) AS OCCUPATION_TYPE_mean_EXT_SOURCE_1, CAST(avg(EXT_SOURCE_2) AS DOUBLE) AS OCCUPATION_TYPE_mean_EXT_SOURCE_2, CAST(avg(EXT_SOURCE_3) AS DOUBLE) AS OCCUPATION_TYPE_mean_EXT_SOURCE_3
    FROM cleaned GROUP BY split, OCCUPATION_TYPE
)
SELECT a.SK_ID_CURR, a.split,
       g0.CODE_GENDER_NAME_EDUCATION_TYPE_max_AMT_ANNUITY,
       g0.CODE_GENDER_NAME_EDUCATION_TYPE_max_AMT_CREDIT,
       g0.CODE_GENDER_NAME_EDUCATION_TYPE_mean_EXT_SOURCE_1,
       g0.CODE_GENDER_NAME_EDUCATION_TYPE_mean_EXT_SOURCE_2,
       g0.CODE_GENDER_NAME_EDUCATION_TYPE_max_OWN_CAR_AGE,
       g0.CODE_GENDER_NAME_EDUCATION_TYPE_sum_OWN_CAR_AGE,
       g1.CODE_GENDER_ORGANIZATION_TYPE_mean_AMT_ANNUITY,
       g1.CODE_GENDER_ORGANIZATION_TYPE_mean_AMT_INCOME_TOTAL,
       g1.CODE_GENDER_ORGANIZATION_TYPE_mean_DAYS_REGISTRATION,
       g1.CODE_GENDER_ORGANIZATION_TYPE_mean_EXT_SOURCE_1,
       g2.CODE_GENDER_REG_CITY_NOT_WORK_CITY_mean_AMT_ANNUITY,
       g2.CODE_GENDER_REG_CITY_NOT_WORK_CITY_mean_CNT_CHILDREN,
       g2.CODE_GENDER_REG_CITY_NOT_WORK_CITY_mean_DAYS_ID_PUBLISH,
       g3.CODE_GENDER_NAME_EDUCATION_TYPE_OCCUPATION_TYPE_REG_CITY_NOT_WORK_CITY_mean_EXT_SOURCE_1,
       g3.CODE_GENDER_NAME_EDUCATION_TYPE_OCCUPATION_TYPE_REG_CITY_NOT_WORK_CITY_mean_EXT_SOURCE_2,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_AMT_CREDIT,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_AMT_REQ_CREDIT_BUREAU_YEAR,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_APARTMENTS_AVG,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_BASEMENTAREA_AVG,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_EXT_SOURCE_1,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_EXT_SOURCE_2,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_EXT_SOURCE_3,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_NONLIVINGAREA_AVG,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_OWN_CAR_AGE,
       g4.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_mean_YEARS_BUILD_AVG,
       g5.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_REG_CITY_NOT_WORK_CITY_mean_ELEVATORS_AVG,
       g5.NAME_EDUCATION_TYPE_OCCUPATION_TYPE_REG_CITY_NOT_WORK_CITY_mean_EXT_SOURCE_1,
       g6.OCCUPATION_TYPE_mean_AMT_ANNUITY,
       g6.OCCUPATION_TYPE_mean_CNT_CHILDREN,
       g6.OCCUPATION_TYPE_mean_CNT_FAM_MEMBERS,
       g6.OCCUPATION_TYPE_mean_DAYS_BIRTH,
       g6.OCCUPATION_TYPE_mean_DAYS_EMPLOYED,
       g6.OCCUPATION_TYPE_mean_DAYS_ID_PUBLISH,
       g6.OCCUPATION_TYPE_mean_DAYS_REGISTRATION,
       g6.OCCUPATION_TYPE_mean_EXT_SOURCE_1,
       g6.OCCUPATION_TYPE_mean_EXT_SOURCE_2,
       g6.OCCUPATION_TYPE_mean_EXT_SOURCE_3
FROM cleaned a
LEFT JOIN g0 ON g0.split = a.split AND g0.CODE_GENDER = a.CODE_GENDER AND g0.NAME_EDUCATION_TYPE = a.NAME_EDUCATION_TYPE
LEFT JOIN g1 ON g1.split = a.split AND g1.CODE_GENDER = a.CODE_GENDER AND g1.ORGANIZATION_TYPE = a.ORGANIZATION_TYPE
LEFT JOIN g2 ON g2.split = a.split AND g2.CODE_GENDER = a.CODE_GENDER AND g2.REG_CITY_NOT_WORK_CITY = a.REG_CITY_NOT_WORK_CITY
LEFT JOIN g3 ON g3.split = a.split AND g3.CODE_GENDER = a.CODE_GENDER AND g3.NAME_EDUCATION_TYPE = a.NAME_EDUCATION_TYPE AND g3.OCCUPATION_TYPE = a.OCCUPATION_TYPE AND g3.REG_CITY_NOT_WORK_CITY = a.REG_CITY_NOT_WORK_CITY
LEFT JOIN g4 ON g4.split = a.split AND g4.NAME_EDUCATION_TYPE = a.NAME_EDUCATION_TYPE AND g4.OCCUPATION_TYPE = a.OCCUPATION_TYPE
LEFT JOIN g5 ON g5.split = a.split AND g5.NAME_EDUCATION_TYPE = a.NAME_EDUCATION_TYPE AND g5.OCCUPATION_TYPE = a.OCCUPATION_TYPE AND g5.REG_CITY_NOT_WORK_CITY = a.REG_CITY_NOT_WORK_CITY
LEFT JOIN g6 ON g6.split = a.split AND g6.OCCUPATION_TYPE = a.OCCUPATION_TYPE
