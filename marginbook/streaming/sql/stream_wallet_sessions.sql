WITH gaps AS (
    SELECT *, created >= lag(created) OVER (PARTITION BY walletdetailsid ORDER BY created) + INTERVAL 30 MINUTE AS gap
    FROM ${latest_rows}
    WHERE walletdetailsid IS NOT NULL AND created IS NOT NULL
),
visits AS (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY walletdetailsid ORDER BY created) AS visit FROM gaps)
SELECT walletdetailsid, min(created) AS session_start, max(created) AS session_end, count(*) AS transactions,
       count(*) FILTER (transactionstatus = 'TransactionStatus_FAILED') AS failed,
       ifnull(sum(service_fees) FILTER (settled), 0)::DECIMAL(28, 2) AS service_fees
FROM visits
GROUP BY walletdetailsid, visit
