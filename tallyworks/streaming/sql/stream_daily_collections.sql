-- Each merchant's daily takings and refunds, with identical rows counted once.
SELECT merchant_id, date_payment, count(*) AS n_payments,
       coalesce(sum(payment) FILTER (payment > 0), 0)::BIGINT AS received,
       coalesce(-sum(payment) FILTER (payment < 0), 0)::BIGINT AS refunded,
       count(*) FILTER (booked_at::DATE > date_payment) AS n_late
FROM (SELECT DISTINCT * FROM payments)
WHERE date_payment IS NOT NULL AND payment IS NOT NULL
GROUP BY ALL
