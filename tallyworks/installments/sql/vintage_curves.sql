-- Repayment and serious arrears of each purchase month's contracts as they age.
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
)
SELECT date_trunc('month', date_purch)::DATE AS cohort, age::INT AS age, count(*) AS n_contracts,
       count(*) FILTER (behind >= 3) AS n_behind_3plus, sum(paid)::BIGINT AS paid,
       sum(paid) / sum(qu_inst::BIGINT * inst) AS repaid_share
FROM states
GROUP BY ALL
