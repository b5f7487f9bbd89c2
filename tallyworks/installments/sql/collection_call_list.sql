-- Each merchant's 20 contracts with the largest arrears in April 2020.
WITH totals AS (
    SELECT merchant_id, contract_number, sum(payment)::BIGINT AS total,
           max(date_payment) FILTER (payment > 0) AS last_payment_date
    FROM payments
    GROUP BY ALL
),
debts AS (
    SELECT *, qu_inst::BIGINT * inst AS contract_amount, coalesce(total, 0) AS paid,
           least(qu_inst, date_diff('month', date_purch, DATE '2020-04-30') + 1) * inst AS due_amount,
           greatest(due_amount - paid, 0) AS debt
    FROM installment_plan
    LEFT JOIN totals USING (merchant_id, contract_number)
    WHERE date_purch <= DATE '2020-04-30' AND qu_inst > 0 AND inst > 0
)
SELECT merchant_id, (row_number() OVER worst_first)::INT AS place, contract_number, client_name,
       debt, last_payment_date
FROM debts
LEFT JOIN buyers USING (client_id)
WHERE debt > 0
WINDOW worst_first AS (PARTITION BY merchant_id ORDER BY debt DESC, contract_number)
QUALIFY place <= 20
