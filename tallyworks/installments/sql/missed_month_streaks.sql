-- Each contract's longest run of due months without a payment, through April 2020.
WITH due_months AS (
    SELECT *, unnest(range(least(qu_inst, date_diff('month', date_purch, DATE '2020-04-30') + 1))) AS age
    FROM installment_plan
    WHERE date_purch IS NOT NULL AND qu_inst > 0 AND inst > 0
),
missed AS (
    SELECT *, age - row_number() OVER (PARTITION BY merchant_id, contract_number ORDER BY age) AS run
    FROM due_months c
    ANTI JOIN payments p ON p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number
        AND payment > 0 AND date_diff('month', date_purch, date_payment) = age
),
runs AS (
    SELECT merchant_id, contract_number, run, count(*) AS length,
           date_trunc('month', min(date_purch + to_months(age)))::DATE AS start
    FROM missed
    GROUP BY ALL
)
SELECT merchant_id, contract_number, sum(length)::INT AS n_missed, max(length)::INT AS longest_streak,
       first(start ORDER BY length DESC, start) AS streak_start
FROM runs
GROUP BY ALL
