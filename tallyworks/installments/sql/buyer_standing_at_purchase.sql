-- What each purchase's buyer owed on earlier contracts, as known that morning.
WITH usable AS (
    SELECT * FROM installment_plan
    WHERE date_purch IS NOT NULL AND client_id IS NOT NULL AND qu_inst > 0 AND inst > 0
),
earlier AS (
    SELECT c.merchant_id, c.contract_number,
           greatest(e.qu_inst::BIGINT * e.inst - coalesce(sum(payment), 0), 0) AS left_over,
           greatest(least(date_diff('month', e.date_purch, c.date_purch), e.qu_inst) * e.inst
                    - coalesce(sum(payment), 0), 0) AS behind
    FROM usable c
    JOIN usable e ON e.client_id = c.client_id AND e.date_purch < c.date_purch
    LEFT JOIN payments p ON p.merchant_id = e.merchant_id AND p.contract_number = e.contract_number
        AND booked_at < c.date_purch
    GROUP BY c.merchant_id, c.contract_number, c.date_purch,
             e.merchant_id, e.contract_number, e.date_purch, e.qu_inst, e.inst
)
SELECT merchant_id, contract_number, client_id, date_purch, count(left_over) AS n_earlier,
       count(*) FILTER (left_over > 0) AS n_open, count(*) FILTER (behind > 0) AS n_behind,
       coalesce(sum(left_over), 0)::BIGINT AS balance, coalesce(sum(behind), 0)::BIGINT AS debt
FROM usable
LEFT JOIN earlier USING (merchant_id, contract_number)
GROUP BY ALL
