WITH applicants AS (
    SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
),
loans AS (SELECT DISTINCT SK_ID_PREV FROM previous_application),
owners AS (SELECT DISTINCT SK_ID_PREV, SK_ID_CURR FROM previous_application),
history AS (
    SELECT 'bureau' AS "table", SK_ID_CURR, NULL::BIGINT AS SK_ID_PREV FROM bureau
    UNION ALL SELECT 'previous_application', SK_ID_CURR, NULL FROM previous_application
    UNION ALL SELECT 'credit_card_balance', SK_ID_CURR, SK_ID_PREV FROM credit_card_balance
    UNION ALL SELECT 'pos_cash_balance', SK_ID_CURR, SK_ID_PREV FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', SK_ID_CURR, SK_ID_PREV FROM installments_payments
)
SELECT "table", 'SK_ID_CURR' AS "key", count(*) AS "rows",
    count(*) FILTER (WHERE a.SK_ID_CURR IS NULL) AS orphan_rows,
    count(DISTINCT h.SK_ID_CURR) FILTER (WHERE a.SK_ID_CURR IS NULL) AS orphan_keys,
    NULL::BIGINT AS conflicting_rows
FROM history h LEFT JOIN applicants a ON h.SK_ID_CURR = a.SK_ID_CURR
GROUP BY "table"
UNION ALL
SELECT "table", 'SK_ID_PREV', count(*),
    count(*) FILTER (WHERE l.SK_ID_PREV IS NULL),
    count(DISTINCT h.SK_ID_PREV) FILTER (WHERE l.SK_ID_PREV IS NULL),
    count(*) FILTER (WHERE l.SK_ID_PREV IS NOT NULL AND o.SK_ID_PREV IS NULL)
FROM history h
LEFT JOIN loans l ON h.SK_ID_PREV = l.SK_ID_PREV
LEFT JOIN owners o ON h.SK_ID_PREV = o.SK_ID_PREV AND h.SK_ID_CURR = o.SK_ID_CURR
WHERE "table" NOT IN ('bureau', 'previous_application')
GROUP BY "table"
