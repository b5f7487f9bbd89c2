-- The number of months with a payment, up to the last due month.
SELECT merchant_id, contract_number, count(DISTINCT last_day(date_payment)) AS paid_months
FROM installment_plan
JOIN payments USING (merchant_id, contract_number)
WHERE date_diff('month', date_purch, date_payment) < qu_inst
GROUP BY ALL
