-- Stored row and column counts of every input table.
SELECT 'application_train' AS "table", (SELECT count(*) FROM application_train) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'application_train') AS INTEGER) AS columns
UNION ALL
SELECT 'application_test' AS "table", (SELECT count(*) FROM application_test) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'application_test') AS INTEGER) AS columns
UNION ALL
SELECT 'bureau' AS "table", (SELECT count(*) FROM bureau) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'bureau') AS INTEGER) AS columns
UNION ALL
SELECT 'previous_application' AS "table", (SELECT count(*) FROM previous_application) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'previous_application') AS INTEGER) AS columns
UNION ALL
SELECT 'credit_card_balance' AS "table", (SELECT count(*) FROM credit_card_balance) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'credit_card_balance') AS INTEGER) AS columns
UNION ALL
SELECT 'pos_cash_balance' AS "table", (SELECT count(*) FROM pos_cash_balance) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'pos_cash_balance') AS INTEGER) AS columns
UNION ALL
SELECT 'installments_payments' AS "table", (SELECT count(*) FROM installments_payments) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'installments_payments') AS INTEGER) AS columns
UNION ALL
SELECT 'value_train' AS "table", (SELECT count(*) FROM value_train) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'value_train') AS INTEGER) AS columns
UNION ALL
SELECT 'value_test' AS "table", (SELECT count(*) FROM value_test) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'value_test') AS INTEGER) AS columns
UNION ALL
SELECT 'column_groups' AS "table", (SELECT count(*) FROM column_groups) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'column_groups') AS INTEGER) AS columns
