-- History of each earlier application's applicant before its decision day, and the loan's payments afterwards.
WITH loans AS (SELECT *, row_number() OVER () AS rn FROM previous_application),
earlier AS (
    SELECT l.rn, count(*) AS n, count(*) FILTER (WHERE p.NAME_CONTRACT_STATUS = 'Refused') AS refused
    FROM loans l JOIN previous_application p ON p.SK_ID_CURR = l.SK_ID_CURR AND p.DAYS_DECISION < l.DAYS_DECISION
    GROUP BY l.rn
),
credits AS (
    SELECT l.rn, count(*) AS n, sum(b.AMT_CREDIT_SUM) AS credit,
           count(*) FILTER (WHERE b.DAYS_ENDDATE_FACT IS NULL OR b.DAYS_ENDDATE_FACT >= l.DAYS_DECISION) AS still_open
    FROM loans l JOIN bureau b ON b.SK_ID_CURR = l.SK_ID_CURR AND b.DAYS_CREDIT < l.DAYS_DECISION
    GROUP BY l.rn
),
due AS (
    SELECT l.rn, count(*) AS n,
           max(CASE WHEN i.DAYS_ENTRY_PAYMENT IS NOT NULL
                    THEN least(i.DAYS_ENTRY_PAYMENT, l.DAYS_DECISION) - i.DAYS_INSTALMENT END) AS late
    FROM loans l JOIN installments_payments i ON i.SK_ID_CURR = l.SK_ID_CURR AND i.DAYS_INSTALMENT < l.DAYS_DECISION
    GROUP BY l.rn
),
outcome AS (
    SELECT l.rn, max(i.DAYS_ENTRY_PAYMENT - i.DAYS_INSTALMENT) AS late
    FROM loans l JOIN installments_payments i ON i.SK_ID_PREV = l.SK_ID_PREV AND i.DAYS_INSTALMENT >= l.DAYS_DECISION
    GROUP BY l.rn
)
SELECT l.SK_ID_PREV, l.SK_ID_CURR, l.DAYS_DECISION,
       coalesce(e.n, 0) AS earlier_applications, coalesce(e.refused, 0) AS earlier_refused,
       coalesce(c.n, 0) AS bureau_loans, coalesce(c.still_open, 0) AS bureau_open, coalesce(c.credit, 0) AS bureau_credit,
       coalesce(d.n, 0) AS instalments_due, d.late AS max_days_late, o.late AS outcome_days_late
FROM loans l
LEFT JOIN earlier e ON e.rn = l.rn
LEFT JOIN credits c ON c.rn = l.rn
LEFT JOIN due d ON d.rn = l.rn
LEFT JOIN outcome o ON o.rn = l.rn
