-- Each buyer's contracts, remaining balance and arrears in April 2020.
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
SELECT client_id, client_name, count(*) AS n_contracts, count(DISTINCT merchant_id) AS n_merchants,
       sum(paid)::BIGINT AS paid, sum(greatest(contract_amount - paid, 0))::BIGINT AS balance,
       sum(debt)::BIGINT AS debt
FROM debts
LEFT JOIN buyers USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY ALL
