-- Bursts of one amount booked on one contract, each booking within 30 minutes of the last.
WITH bookings AS (
    SELECT *, booked_at > lag(booked_at) OVER in_order + INTERVAL 30 MINUTE AS after_gap
    FROM payments
    WHERE merchant_id IS NOT NULL AND contract_number IS NOT NULL AND payment > 0
    WINDOW in_order AS (PARTITION BY merchant_id, contract_number, payment ORDER BY booked_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER in_order AS burst
    FROM bookings
    WINDOW in_order AS (PARTITION BY merchant_id, contract_number, payment ORDER BY booked_at)
)
SELECT merchant_id, contract_number, payment, min(booked_at) AS first_booked_at,
       max(booked_at) AS last_booked_at, count(*) AS n_rows
FROM numbered
GROUP BY merchant_id, contract_number, payment, burst
HAVING n_rows >= 2
