-- The five newest instalment rows per applicant (due day descending, remaining columns as tie-breakers).
WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY SK_ID_CURR
        ORDER BY DAYS_INSTALMENT DESC NULLS LAST, SK_ID_PREV DESC NULLS LAST, NUM_INSTALMENT_NUMBER DESC NULLS LAST,
                 NUM_INSTALMENT_VERSION DESC NULLS LAST, DAYS_ENTRY_PAYMENT DESC NULLS LAST,
                 AMT_INSTALMENT DESC NULLS LAST, AMT_PAYMENT DESC NULLS LAST) AS rn
    FROM installments_payments
)
SELECT SK_ID_CURR, CAST(rn AS INTEGER) AS rank, SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
       DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT
FROM r WHERE rn <= 5
