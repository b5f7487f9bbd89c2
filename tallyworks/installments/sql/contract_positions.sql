-- Every contract's status, arrears and aging bucket in April 2020.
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
SELECT merchant_id, contract_number, strftime(date_purch, '%d.%m.%Y') AS purchase_date,
       qu_inst AS term_months, inst::BIGINT AS monthly_amount,
       strftime(date_purch + to_months(qu_inst - 1), '%d.%m.%Y') AS last_due_date,
       contract_amount, due_amount, paid, debt, contract_status, debt_status, not_yet_due,
       if(overdue = 0, 1, 0) AS is_overdue_0,
       if(overdue = 1, 1, 0) AS is_overdue_1,
       if(overdue = 2, 1, 0) AS is_overdue_2,
       if(overdue = 3, 1, 0) AS is_overdue_3,
       if(overdue >= 4, 1, 0) AS is_overdue_4plus,
       if(overdue = 0, debt, 0) AS debt_overdue_0,
       if(overdue = 1, debt, 0) AS debt_overdue_1,
       if(overdue = 2, debt, 0) AS debt_overdue_2,
       if(overdue = 3, debt, 0) AS debt_overdue_3,
       if(overdue >= 4, debt, 0) AS debt_overdue_4plus
FROM positions
