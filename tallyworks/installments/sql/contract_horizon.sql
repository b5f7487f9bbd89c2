-- The first and last date of every contract's ledger.
SELECT merchant_id, contract_number, date_purch AS begin_date,
       (date_purch + to_months(qu_inst - 1))::DATE AS last_due,
       greatest(last_due, max(date_payment)) AS horizon, inst::BIGINT AS monthly_amount
FROM installment_plan
LEFT JOIN payments USING (merchant_id, contract_number)
GROUP BY merchant_id, contract_number, date_purch, qu_inst, inst
