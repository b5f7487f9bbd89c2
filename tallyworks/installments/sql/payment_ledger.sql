-- Every contract's schedule with the payments of each month.
WITH RECURSIVE horizons AS (
    SELECT merchant_id, contract_number, date_purch AS begin_date,
           (date_purch + to_months(qu_inst - 1))::DATE AS last_due,
           greatest(last_due, max(date_payment)) AS horizon, inst::BIGINT AS monthly_amount
    FROM installment_plan
    LEFT JOIN payments USING (merchant_id, contract_number)
    GROUP BY merchant_id, contract_number, date_purch, qu_inst, inst
),
schedule AS (
    SELECT *, begin_date AS schedule_date FROM horizons WHERE begin_date <= horizon
    UNION ALL
    SELECT * REPLACE ((schedule_date + INTERVAL 1 MONTH)::DATE AS schedule_date)
    FROM schedule
    WHERE schedule_date + INTERVAL 1 MONTH <= horizon
)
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
ORDER BY s.merchant_id, s.contract_number, due_year, due_month
