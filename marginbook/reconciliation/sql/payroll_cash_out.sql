WITH moves AS (FROM ${latest_rows} WHERE settled AND walletdetailsid IS NOT NULL AND created IS NOT NULL),
payroll AS (FROM moves WHERE kind = 'SEND_SME_PAYROLL_DEPOSIT'),
assigned AS (
    SELECT p.id, w.txn_amount, w.service_fees
    FROM moves w
    JOIN payroll p ON p.walletdetailsid = w.walletdetailsid AND w.created BETWEEN p.created AND p.created + INTERVAL 72 HOUR
    WHERE w.kind = 'ATM_CASH_OUT' AND w.isreversedflag IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY p.created DESC, p.id) = 1
),
drawn AS (SELECT id, sum(txn_amount) AS cash, sum(service_fees) AS cash_fees FROM assigned GROUP BY ALL)
SELECT clientid, month, count(*) AS deposits, ifnull(sum(txn_amount), 0)::DECIMAL(28, 2) AS paid,
       count(drawn.id) AS cashed_deposits, ifnull(sum(cash), 0)::DECIMAL(28, 2) AS withdrawn,
       ifnull(sum(cash_fees), 0)::DECIMAL(28, 2) AS withdrawal_fees
FROM payroll
LEFT JOIN drawn ON drawn.id = payroll.id
GROUP BY ALL
