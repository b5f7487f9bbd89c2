-- Payments that name no contract, each with the unpaid contract that fits it best.
WITH paid AS (FROM payments WHERE date_payment IS NOT NULL AND payment > 0),
orphans AS (
    SELECT *, count(*) AS n_copies
    FROM paid ANTI JOIN installment_plan USING (merchant_id, contract_number)
    GROUP BY ALL
)
SELECT o.*, n_candidates, best.merchant_id AS suggested_merchant_id,
       best.contract_number AS suggested_contract_number
FROM orphans AS o, LATERAL (
    SELECT count(*) AS n_candidates,
           min({distance: abs(day(c.date_purch) - day(o.date_payment)),
                merchant_id: c.merchant_id, contract_number: c.contract_number}) AS best
    FROM installment_plan AS c
    WHERE if(o.merchant_id IS NULL, c.contract_number = o.contract_number, c.merchant_id = o.merchant_id)
      AND c.inst = o.payment
      AND date_diff('month', c.date_purch, o.date_payment) BETWEEN 0 AND c.qu_inst - 1
      AND NOT EXISTS (
          FROM paid AS own
          WHERE own.merchant_id = c.merchant_id AND own.contract_number = c.contract_number
            AND last_day(own.date_payment) = last_day(o.date_payment))
)
