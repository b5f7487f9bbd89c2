-- Every contract's due dates, each a month after the one before.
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
SELECT merchant_id, contract_number, schedule_date,
       if(schedule_date > last_due, 0, monthly_amount) AS scheduled_amount
FROM schedule
