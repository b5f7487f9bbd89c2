-- Payments per contract and month.
SELECT merchant_id, contract_number, date_trunc('month', date_payment)::DATE AS pay_month,
       count(*) AS n_payments, sum(payment)::BIGINT AS paid, max(booked_at) AS last_booked_at
FROM payments
WHERE merchant_id IS NOT NULL AND contract_number IS NOT NULL AND date_payment IS NOT NULL
GROUP BY ALL
