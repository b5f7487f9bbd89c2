-- Moves between arrears buckets from one month end to the next, through April 2020.
WITH ages AS (
    SELECT *, unnest(range(date_diff('month', date_purch, DATE '2020-04-30') + 1)) AS age
    FROM installment_plan
    WHERE date_purch IS NOT NULL AND qu_inst > 0 AND inst > 0
),
month_ends AS (
    SELECT c.*, last_day(date_purch + to_months(age)) AS month_end,
           least(age + 1, qu_inst) * inst AS due, coalesce(sum(payment), 0) AS paid
    FROM ages c
    LEFT JOIN payments p ON p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number
        AND date_diff('month', date_purch, date_payment) <= age
    GROUP BY ALL
),
states AS (
    SELECT *, greatest(due - paid, 0) AS debt, least((debt + inst - 1) // inst, 4)::INT AS behind
    FROM month_ends
),
moves AS (
    SELECT month_end, lag(behind) OVER by_age AS from_behind, behind AS to_behind
    FROM states
    WHERE age < qu_inst
    WINDOW by_age AS (PARTITION BY merchant_id, contract_number ORDER BY age)
    QUALIFY age > 0
)
SELECT date_trunc('month', month_end)::DATE AS month_start, from_behind, to_behind,
       count(*) AS n_contracts,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_behind) AS share
FROM moves
GROUP BY month_end, from_behind, to_behind
