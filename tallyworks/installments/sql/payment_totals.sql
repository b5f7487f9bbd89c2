-- The sum paid on every contract.
SELECT merchant_id, contract_number, sum(payment)::BIGINT AS paid
FROM installment_plan
LEFT JOIN payments USING (merchant_id, contract_number)
GROUP BY ALL
