-- Six contiguous folds within each TARGET class, rows in SK_ID_CURR order.
WITH r AS (
    SELECT SK_ID_CURR, TARGET,
           row_number() OVER (PARTITION BY TARGET ORDER BY SK_ID_CURR) - 1 AS pos,
           count(*) OVER (PARTITION BY TARGET) AS n
    FROM application_train
), q AS (
    SELECT *, n // 6 AS q, n % 6 AS r FROM r
)
SELECT SK_ID_CURR, TARGET,
       CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold
FROM q
