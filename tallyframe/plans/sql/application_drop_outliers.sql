SELECT *
FROM application_train
WHERE coalesce(AMT_INCOME_TOTAL BETWEEN 0 AND 1000000, true) AND coalesce(OWN_CAR_AGE BETWEEN 0 AND 60, true)
