-- Distinct earlier loans per applicant over the three monthly and payment tables (exact count).
WITH pairs AS (
    SELECT SK_ID_CURR, SK_ID_PREV FROM installments_payments
    UNION ALL SELECT SK_ID_CURR, SK_ID_PREV FROM credit_card_balance
    UNION ALL SELECT SK_ID_CURR, SK_ID_PREV FROM pos_cash_balance
)
SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS loans FROM pairs GROUP BY SK_ID_CURR
