-- When each installment was settled, with payments applied oldest first.
WITH RECURSIVE schedule AS (
    SELECT merchant_id, contract_number, qu_inst, inst::BIGINT AS inst,
           1 AS installment_no, date_purch AS due_date
    FROM installment_plan
    WHERE date_purch IS NOT NULL AND qu_inst > 0 AND inst > 0
    UNION ALL
    SELECT merchant_id, contract_number, qu_inst, inst,
           installment_no + 1, (due_date + INTERVAL 1 MONTH)::DATE
    FROM schedule
    WHERE installment_no < qu_inst
),
days AS (
    SELECT merchant_id, contract_number, date_payment, payment AS paid,
           sum(payment) OVER (PARTITION BY merchant_id, contract_number ORDER BY date_payment) AS so_far
    FROM payments
    WHERE date_payment IS NOT NULL AND payment IS NOT NULL
)
SELECT c.merchant_id, c.contract_number, installment_no, due_date,
       least(inst, greatest(0, coalesce(sum(paid), 0) - (installment_no - 1) * inst))::BIGINT AS allocated,
       CASE WHEN allocated = inst
            THEN min(date_payment) FILTER (so_far >= installment_no * inst) END AS settled_on,
       (settled_on - due_date)::INT AS days_late
FROM schedule c
LEFT JOIN days p ON p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number
GROUP BY c.merchant_id, c.contract_number, installment_no, due_date, inst
