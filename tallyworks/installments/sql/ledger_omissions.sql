-- Payments that the balance counts but the ledger doesn't show.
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
),
unmatched AS (
    SELECT p.* FROM payments p
    ANTI JOIN schedule s ON p.merchant_id = s.merchant_id AND p.contract_number = s.contract_number
        AND last_day(date_payment) = last_day(schedule_date)
    WHERE payment IS NOT NULL
)
SELECT merchant_id, contract_number,
       CASE WHEN date_payment IS NULL THEN 'undated'
            WHEN (begin_date <= horizon) IS NOT TRUE THEN 'no_schedule'
            WHEN date_payment < begin_date THEN 'before_purchase_month'
            ELSE 'after_last_schedule_date' END AS reason,
       count(*) AS n_payments, sum(payment)::BIGINT AS omitted
FROM unmatched
JOIN horizons USING (merchant_id, contract_number)
GROUP BY ALL
