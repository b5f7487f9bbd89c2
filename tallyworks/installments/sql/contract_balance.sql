-- Every contract's value, amount paid, remainder and arrears in April 2020.
WITH contracts AS (
    SELECT *, date_diff('month', date_purch, DATE '2020-04-30') AS elapsed,
           CASE WHEN qu_inst + elapsed IS NOT NULL THEN least(qu_inst, elapsed + 1) END AS due_count
    FROM installment_plan
),
totals AS (
    SELECT merchant_id, contract_number, sum(payment)::BIGINT AS paid FROM payments GROUP BY ALL
)
SELECT merchant_id, contract_number, qu_inst::BIGINT * inst AS contract_amount, paid,
       contract_amount - paid AS balance, due_count * inst - paid AS signed_debt
FROM contracts
LEFT JOIN totals USING (merchant_id, contract_number)
