-- The rows in each of the three lookup copies.
SELECT 'installment_plan' AS table_name, count(*) AS n_rows FROM installment_plan
UNION ALL
SELECT 'buyers', count(*) FROM buyers
UNION ALL
SELECT 'payments', count(*) FROM payments
