-- Per instalment row: days late, amount overpaid and their positive flags.
SELECT
    SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
    DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS instalment_paid_late_in_days,
    CAST(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN 1 ELSE 0 END AS INTEGER) AS instalment_paid_late,
    AMT_PAYMENT - AMT_INSTALMENT AS instalment_paid_over_amount,
    CAST(CASE WHEN AMT_PAYMENT - AMT_INSTALMENT > 0 THEN 1 ELSE 0 END AS INTEGER) AS instalment_paid_over
FROM installments_payments
