-- Where each contract and its payments are after archiving with the cutoff 2020-04-30.
WITH totals AS (
    SELECT merchant_id, contract_number, count(*) AS n_payments, sum(payment)::BIGINT AS paid,
           max(booked_at) AS last_booked
    FROM payments
    GROUP BY ALL
),
contracts AS (
    SELECT merchant_id, contract_number, client_id,
           coalesce(qu_inst > 0 AND inst > 0 AND paid >= qu_inst::BIGINT * inst
                    AND date_diff('month', date_purch, DATE '2020-04-30') >= qu_inst
                    AND last_booked < TIMESTAMP '2020-05-01', false) AS is_settled
    FROM installment_plan
    LEFT JOIN totals USING (merchant_id, contract_number)
),
remaining AS (
    SELECT * FROM buyers WHERE client_id IN (SELECT client_id FROM contracts WHERE NOT is_settled)
)
SELECT merchant_id, contract_number, if(is_settled, 'archive', 'live') AS store,
       is_settled IS NOT NULL AS has_contract, coalesce(n_payments, 0) AS n_payments, paid, client_name
FROM contracts
FULL JOIN totals USING (merchant_id, contract_number)
LEFT JOIN remaining USING (client_id)
