-- Each merchant's receivables in every month from January 2018 to April 2020.
WITH contracts AS (FROM installment_plan WHERE date_purch IS NOT NULL AND qu_inst > 0 AND inst > 0),
entries AS (
    SELECT merchant_id, date_trunc('month', date_purch)::DATE AS month, 'financed' AS kind,
           qu_inst::BIGINT * inst AS change, false AS is_late
    FROM contracts
    UNION ALL
    SELECT merchant_id, date_trunc('month', booked_at)::DATE AS month,
           CASE WHEN inst IS NULL THEN 'suspense' WHEN payment > 0 THEN 'received' ELSE 'refunded' END,
           -payment::BIGINT, inst IS NOT NULL AND date_payment < month
    FROM payments LEFT JOIN contracts USING (merchant_id, contract_number)
    WHERE payment IS NOT NULL
),
closed AS (SELECT range::DATE AS month_start FROM range(DATE '2018-01-01', DATE '2020-05-01', INTERVAL 1 MONTH))
SELECT merchant_id, month_start,
       sum(if(month < month_start AND kind <> 'suspense', change, 0))::BIGINT AS opening,
       sum(if(month = month_start AND kind = 'financed', change, 0))::BIGINT AS financed,
       sum(if(month = month_start AND kind = 'received', -change, 0))::BIGINT AS received,
       sum(if(month = month_start AND kind = 'refunded', change, 0))::BIGINT AS refunded,
       sum(if(kind <> 'suspense', change, 0))::BIGINT AS closing,
       sum(if(month = month_start AND is_late, -change, 0))::BIGINT AS backdated,
       sum(if(month = month_start AND kind = 'suspense', -change, 0))::BIGINT AS suspense
FROM entries JOIN closed ON month <= month_start
GROUP BY merchant_id, month_start
