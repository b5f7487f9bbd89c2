-- Whether each contract's first installment was paid within 30 days of the purchase.
SELECT c.merchant_id, c.contract_number, min(date_payment) AS first_payment_date,
       coalesce(sum(payment), 0)::BIGINT AS paid,
       CASE WHEN paid >= inst THEN 'paid' WHEN paid = 0 THEN 'unpaid' ELSE 'partial' END AS status
FROM installment_plan c
LEFT JOIN payments p ON p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number
    AND payment > 0 AND date_payment BETWEEN date_purch - 30 AND date_purch + 30
WHERE date_purch IS NOT NULL AND inst > 0
GROUP BY c.merchant_id, c.contract_number, inst
