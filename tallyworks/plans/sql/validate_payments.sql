-- The payments that fail a check, each with the first reason that applies.
WITH checked AS (
    SELECT p.*,
           CASE WHEN p.merchant_id IS NULL OR p.contract_number IS NULL THEN 'missing_key'
                WHEN c.merchant_id IS NULL THEN 'unknown_contract'
                WHEN date_payment IS NULL THEN 'missing_date'
                WHEN payment IS NULL THEN 'missing_amount'
                WHEN date_payment < date_purch THEN 'before_purchase'
                WHEN row_number() OVER copies > 1 THEN 'repeat' END AS reason
    FROM payments p
    LEFT JOIN installment_plan c USING (merchant_id, contract_number)
    WINDOW copies AS (PARTITION BY p.merchant_id, p.contract_number, date_payment, payment, booked_at)
)
SELECT * FROM checked WHERE reason IS NOT NULL
