-- Details, ledger and balance of the default contract in April 2020.
WITH RECURSIVE horizons AS (
    SELECT merchant_id, contract_number, date_purch AS begin_date,
           (date_purch + to_months(qu_inst - 1))::DATE AS last_due,
           greatest(last_due, max(date_payment)) AS horizon, inst::BIGINT AS monthly_amount
    FROM installment_plan
    LEFT JOIN payments USING (merchant_id, contract_number)
    WHERE merchant_id = 11 AND contract_number = 2222
    GROUP BY merchant_id, contract_number, date_purch, qu_inst, inst
),
schedule AS (
    SELECT *, begin_date AS schedule_date FROM horizons WHERE begin_date <= horizon
    UNION ALL
    SELECT * REPLACE ((schedule_date + INTERVAL 1 MONTH)::DATE AS schedule_date)
    FROM schedule
    WHERE schedule_date + INTERVAL 1 MONTH <= horizon
),
ledger AS (
    SELECT s.merchant_id, s.contract_number,
           year(schedule_date)::INT AS due_year, month(schedule_date)::INT AS due_month,
           if(row_number() OVER in_month > 1 OR schedule_date > last_due, 0, monthly_amount)
               AS installment_amount,
           strftime(date_payment, '%d.%m.%Y') AS payment_date, coalesce(payment, 0)::BIGINT AS paid_amount
    FROM schedule s
    LEFT JOIN payments p ON p.merchant_id = s.merchant_id AND p.contract_number = s.contract_number
        AND last_day(date_payment) = last_day(schedule_date)
    WINDOW in_month AS (
        PARTITION BY s.merchant_id, s.contract_number, schedule_date
        ORDER BY date_payment, coalesce(payment, 0))
),
contracts AS (
    SELECT *, date_diff('month', date_purch, DATE '2020-04-30') AS elapsed,
           CASE WHEN qu_inst + elapsed IS NOT NULL THEN least(qu_inst, elapsed + 1) END AS due_count
    FROM installment_plan
),
totals AS (
    SELECT merchant_id, contract_number, sum(payment)::BIGINT AS paid FROM payments GROUP BY ALL
)
SELECT merchant_id, contract_number, merchant_name, client_name, brand_name, phone_name, color_name,
       qu_inst AS term_months, inst::BIGINT AS monthly_amount,
       strftime(date_purch, '%d.%m.%Y') AS purchase_date,
       due_count::INT AS due_count, due_count * inst AS due_amount,
       due_year, due_month, installment_amount, payment_date, paid_amount,
       qu_inst::BIGINT * inst AS contract_amount, paid,
       contract_amount - paid AS balance, due_amount - paid AS signed_debt
FROM contracts
LEFT JOIN ledger USING (merchant_id, contract_number)
LEFT JOIN totals USING (merchant_id, contract_number)
LEFT JOIN merchants USING (merchant_id)
LEFT JOIN buyers USING (client_id)
LEFT JOIN phones USING (phone_id)
LEFT JOIN brands USING (brand_id)
LEFT JOIN colors USING (color_id)
WHERE merchant_id = 11 AND contract_number = 2222
ORDER BY due_year, due_month
