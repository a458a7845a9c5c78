-- Per-applicant row features for both splits: placeholders nulled, fourteen ratios, external-score statistics.
WITH apps AS (
    SELECT 'train' AS split, * EXCLUDE (TARGET) FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
), c AS (
    SELECT * REPLACE (
        CAST(nullif(DAYS_EMPLOYED, 365243) AS DOUBLE) AS DAYS_EMPLOYED,
        nullif(ORGANIZATION_TYPE, 'XNA') AS ORGANIZATION_TYPE),
        list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL) AS ext
    FROM apps
)
SELECT
    SK_ID_CURR, split, DAYS_EMPLOYED, ORGANIZATION_TYPE,
    AMT_ANNUITY / nullif(AMT_INCOME_TOTAL, 0) AS annuity_income_percentage,
    OWN_CAR_AGE / nullif(DAYS_BIRTH, 0) AS car_to_birth_ratio,
    OWN_CAR_AGE / nullif(DAYS_EMPLOYED, 0) AS car_to_employ_ratio,
    CNT_CHILDREN / nullif(CNT_FAM_MEMBERS, 0) AS children_ratio,
    AMT_CREDIT / nullif(AMT_ANNUITY, 0) AS credit_to_annuity_ratio,
    AMT_CREDIT / nullif(AMT_GOODS_PRICE, 0) AS credit_to_goods_ratio,
    AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0) AS credit_to_income_ratio,
    DAYS_EMPLOYED / nullif(DAYS_BIRTH, 0) AS days_employed_percentage,
    AMT_INCOME_TOTAL / nullif(AMT_CREDIT, 0) AS income_credit_percentage,
    AMT_INCOME_TOTAL / nullif(1 + CNT_CHILDREN, 0) AS income_per_child,
    AMT_INCOME_TOTAL / nullif(CNT_FAM_MEMBERS, 0) AS income_per_person,
    AMT_ANNUITY / nullif(AMT_CREDIT, 0) AS payment_rate,
    DAYS_LAST_PHONE_CHANGE / nullif(DAYS_BIRTH, 0) AS phone_to_birth_ratio,
    DAYS_LAST_PHONE_CHANGE / nullif(DAYS_EMPLOYED, 0) AS phone_to_employ_ratio,
    2 * EXT_SOURCE_1 + 3 * EXT_SOURCE_2 + 4 * EXT_SOURCE_3 AS external_sources_weighted,
    list_min(ext) AS external_sources_min,
    list_max(ext) AS external_sources_max,
    coalesce(list_sum(ext), 0.0) AS external_sources_sum,
    list_avg(ext) AS external_sources_mean,
    list_aggregate(ext, 'median') AS external_sources_nanmedian
FROM c
