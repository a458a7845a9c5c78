-- Both value splits stacked with split and stored position; test rows get the mean training target.
SELECT ID, 'train' AS split, row_number() OVER () - 1 AS position, target, * EXCLUDE (ID, target)
FROM value_train
UNION ALL BY NAME
SELECT ID, 'test' AS split, row_number() OVER () - 1 AS position, (SELECT avg(target) FROM value_train) AS target,
       * EXCLUDE (ID)
FROM value_test
