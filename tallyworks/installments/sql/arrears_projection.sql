-- The chance of each move between arrears buckets in one to twelve months.
WITH RECURSIVE ages AS (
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
),
counts AS (
    SELECT from_behind, to_behind, count(month_end) AS n
    FROM (SELECT (cell // 5)::INT AS from_behind, (cell % 5)::INT AS to_behind FROM range(25) t(cell))
    LEFT JOIN moves USING (from_behind, to_behind)
    GROUP BY ALL
),
step AS (
    SELECT from_behind, to_behind,
           coalesce(n / nullif(sum(n) OVER (PARTITION BY from_behind), 0), (from_behind = to_behind)::INT)
               AS chance
    FROM counts
),
projection AS (
    SELECT from_behind, to_behind, 1 AS months_ahead, chance AS probability FROM step
    UNION ALL
    SELECT so_far.from_behind, step.to_behind, months_ahead + 1, sum(probability * chance)
    FROM projection so_far
    JOIN step ON step.from_behind = so_far.to_behind
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM projection
