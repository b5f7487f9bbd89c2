-- Contracts and debt in each aging bucket in April 2020, by status.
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
SELECT contract_status, debt_status, sum(contract_amount)::BIGINT AS contract_amount,
       sum(due_amount)::BIGINT AS due_amount, sum(paid)::BIGINT AS paid, count(*) AS n_contracts,
       sum(debt)::BIGINT AS debt, sum(not_yet_due)::BIGINT AS not_yet_due,
       count(*) FILTER (overdue = 0) AS n_overdue_0,
       count(*) FILTER (overdue = 1) AS n_overdue_1,
       count(*) FILTER (overdue = 2) AS n_overdue_2,
       count(*) FILTER (overdue = 3) AS n_overdue_3,
       count(*) FILTER (overdue >= 4) AS n_overdue_4plus,
       coalesce(sum(debt) FILTER (overdue = 0), 0)::BIGINT AS debt_overdue_0,
       coalesce(sum(debt) FILTER (overdue = 1), 0)::BIGINT AS debt_overdue_1,
       coalesce(sum(debt) FILTER (overdue = 2), 0)::BIGINT AS debt_overdue_2,
       coalesce(sum(debt) FILTER (overdue = 3), 0)::BIGINT AS debt_overdue_3,
       coalesce(sum(debt) FILTER (overdue >= 4), 0)::BIGINT AS debt_overdue_4plus
FROM positions
GROUP BY ALL
