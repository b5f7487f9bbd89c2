-- Every contract's names, terms and amount due by April 2020.
WITH contracts AS (
    SELECT *, date_diff('month', date_purch, DATE '2020-04-30') AS elapsed,
           CASE WHEN qu_inst + elapsed IS NOT NULL THEN least(qu_inst, elapsed + 1) END AS due_count
    FROM installment_plan
)
SELECT merchant_id, contract_number, merchant_name, client_name, brand_name, phone_name, color_name,
       qu_inst AS term_months, inst::BIGINT AS monthly_amount,
       strftime(date_purch, '%d.%m.%Y') AS purchase_date,
       due_count::INT AS due_count, due_count * inst AS due_amount
FROM contracts
LEFT JOIN merchants USING (merchant_id)
LEFT JOIN buyers USING (client_id)
LEFT JOIN phones USING (phone_id)
LEFT JOIN brands USING (brand_id)
LEFT JOIN colors USING (color_id)
