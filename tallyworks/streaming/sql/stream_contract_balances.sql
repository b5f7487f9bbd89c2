-- The balance and arrears in April 2020 of every contract with a payment.
WITH contracts AS (
    SELECT *, date_diff('month', date_purch, DATE '2020-04-30') AS elapsed,
           CASE WHEN qu_inst + elapsed IS NOT NULL THEN least(qu_inst, elapsed + 1) END AS due_count
    FROM installment_plan
)
SELECT merchant_id, contract_number, count(*) AS n_payments, sum(payment)::BIGINT AS paid,
       max(date_payment) AS last_payment_date,
       qu_inst::BIGINT * inst - paid AS balance, due_count * inst - paid AS signed_debt
FROM contracts
JOIN payments USING (merchant_id, contract_number)
WHERE payment IS NOT NULL
GROUP BY merchant_id, contract_number, qu_inst, inst, due_count
