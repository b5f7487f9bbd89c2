-- The number of rows in each of the four installment reports for April 2020.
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
contracts AS (
    SELECT *, date_diff('month', date_purch, DATE '2020-04-30') AS elapsed,
           CASE WHEN qu_inst + elapsed IS NOT NULL THEN least(qu_inst, elapsed + 1) END AS due_count
    FROM installment_plan
),
totals AS (
    SELECT merchant_id, contract_number, sum(payment)::BIGINT AS paid FROM payments GROUP BY ALL
),
counts AS (
    SELECT unnest(['contract_details', 'contract_balance']) AS report, count(*) AS n_rows FROM contracts
    UNION ALL
    SELECT 'payment_ledger', count(*)
    FROM schedule s
    LEFT JOIN payments p ON p.merchant_id = s.merchant_id AND p.contract_number = s.contract_number
        AND last_day(date_payment) = last_day(schedule_date)
    UNION ALL
    SELECT 'debt_aging_summary',
           count(DISTINCT ((elapsed >= qu_inst) IS TRUE, (paid < due_count * inst) IS TRUE))
    FROM contracts
    LEFT JOIN totals USING (merchant_id, contract_number)
)
SELECT report, DATE '2020-04-30' AS report_date, n_rows FROM counts
