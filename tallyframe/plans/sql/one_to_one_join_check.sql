-- Keys repeated on a side of the bureau-feature joins.
SELECT 'features' AS side, SK_ID_CURR, count(*) AS occurrences
FROM (SELECT SK_ID_CURR FROM bureau GROUP BY SK_ID_CURR) GROUP BY SK_ID_CURR HAVING count(*) > 1
UNION ALL
SELECT 'train', SK_ID_CURR, count(*) FROM application_train GROUP BY SK_ID_CURR HAVING count(*) > 1
UNION ALL
SELECT 'test', SK_ID_CURR, count(*) FROM application_test GROUP BY SK_ID_CURR HAVING count(*) > 1
