-- Scheduled against received money per phone brand and month.
WITH contracts AS (
    SELECT * FROM installment_plan
    LEFT JOIN phones USING (phone_id)
    WHERE date_purch IS NOT NULL AND qu_inst > 0 AND inst > 0
),
flows AS (
    SELECT brand_id, date_purch + to_months(unnest(range(qu_inst))) AS day, inst AS due, 0 AS paid
    FROM contracts
    UNION ALL
    SELECT brand_id, date_payment, 0, payment
    FROM contracts
    JOIN payments USING (merchant_id, contract_number)
    WHERE date_payment IS NOT NULL AND payment IS NOT NULL
),
months AS (
    SELECT brand_id, date_trunc('month', day)::DATE AS month_start,
           sum(due)::BIGINT AS scheduled, sum(paid)::BIGINT AS received
    FROM flows
    GROUP BY ALL
)
SELECT brand_id, month_start, brand_name, scheduled, received,
       received / nullif(scheduled, 0) AS collection_rate,
       (sum(scheduled - received) OVER so_far)::BIGINT AS shortfall_to_date
FROM months
LEFT JOIN brands USING (brand_id)
WINDOW so_far AS (PARTITION BY brand_id ORDER BY month_start)
