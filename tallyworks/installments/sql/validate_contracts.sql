-- One row per contract and failed check.
SELECT merchant_id, contract_number, 'merchant' AS problem, merchant_id AS bad_value
FROM installment_plan ANTI JOIN merchants USING (merchant_id)
UNION ALL
SELECT merchant_id, contract_number, 'client', client_id
FROM installment_plan ANTI JOIN buyers USING (client_id)
UNION ALL
SELECT merchant_id, contract_number, 'phone', phone_id
FROM installment_plan ANTI JOIN phones USING (phone_id)
UNION ALL
SELECT merchant_id, contract_number, 'color', color_id
FROM installment_plan ANTI JOIN colors USING (color_id)
UNION ALL
SELECT merchant_id, contract_number, 'brand', brand_id
FROM installment_plan JOIN phones USING (phone_id) ANTI JOIN brands USING (brand_id)
UNION ALL
SELECT merchant_id, contract_number, 'term', qu_inst
FROM installment_plan WHERE qu_inst IS NULL OR qu_inst <= 0
UNION ALL
SELECT merchant_id, contract_number, 'amount', inst
FROM installment_plan WHERE inst IS NULL OR inst <= 0
UNION ALL
SELECT merchant_id, contract_number, 'purchase_date', NULL
FROM installment_plan WHERE date_purch IS NULL
