-- Three contiguous folds over training rows in stored order.
WITH r AS (
    SELECT ID, row_number() OVER () - 1 AS position, count(*) OVER () AS n FROM value_train
), q AS (
    SELECT *, n // 3 AS q, n % 3 AS r FROM r
)
SELECT ID, position,
       CAST(CASE WHEN position < r * (q + 1) THEN position // (q + 1) ELSE r + (position - r * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold
FROM q
