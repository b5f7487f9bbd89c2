-- Money owed in April 2020 that is in no aging bucket.
WITH contracts AS (
    SELECT *, date_diff('month', date_purch, DATE '2020-04-30') AS elapsed,
           CASE WHEN qu_inst + elapsed IS NOT NULL THEN least(qu_inst, elapsed + 1) END AS due_count
    FROM installment_plan
),
totals AS (
    SELECT merchant_id, contract_number, sum(payment)::BIGINT AS paid FROM payments GROUP BY ALL
),
months AS (
    SELECT merchant_id, contract_number, count(DISTINCT last_day(date_payment)) AS paid_months
    FROM installment_plan
    JOIN payments USING (merchant_id, contract_number)
    WHERE date_diff('month', date_purch, date_payment) < qu_inst
    GROUP BY ALL
),
positions AS (
    SELECT *, qu_inst::BIGINT * inst AS contract_amount, due_count * inst AS due_amount,
           if(paid > due_amount, 0, due_amount - paid) AS debt,
           if(elapsed >= qu_inst, 'Finished', 'Actual') AS contract_status,
           if(paid < due_amount, 'Have a debt', 'No debt') AS debt_status,
           contract_amount - due_amount AS not_yet_due, due_count - paid_months AS overdue
    FROM contracts
    LEFT JOIN totals USING (merchant_id, contract_number)
    LEFT JOIN months USING (merchant_id, contract_number)
)
SELECT merchant_id, 'never_paid' AS cause, count(*) AS n_contracts, sum(due_amount)::BIGINT AS debt
FROM positions
WHERE paid IS NULL AND due_amount > 0
GROUP BY ALL
UNION ALL
SELECT merchant_id, 'no_bucket', count(*), sum(debt)::BIGINT
FROM positions
WHERE debt > 0 AND (overdue IS NULL OR overdue < 0)
GROUP BY ALL
