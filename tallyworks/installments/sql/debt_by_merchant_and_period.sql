-- Amounts due, paid and owed in April 2020 by merchant and purchase year, with subtotals.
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
SELECT CASE grouping(merchant_id, purchase_year)
           WHEN 0 THEN 'year' WHEN 1 THEN 'merchant' ELSE 'total' END AS level,
       merchant_id, purchase_year, count(*) AS n_contracts, count(*) FILTER (debt > 0) AS n_in_debt,
       count(DISTINCT client_id) AS n_clients, sum(contract_amount)::BIGINT AS contract_amount,
       sum(due_amount)::BIGINT AS due_amount, sum(paid)::BIGINT AS paid, sum(debt)::BIGINT AS debt
FROM (SELECT *, year(date_purch)::INT AS purchase_year FROM debts)
GROUP BY ROLLUP (merchant_id, purchase_year)
HAVING n_contracts > 0
