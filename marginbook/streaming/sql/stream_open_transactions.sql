WITH history AS (
    SELECT id, count(*) AS deliveries, min(loaddate) AS first_loaddate
    FROM (SELECT DISTINCT * FROM transactions_dimension)
    GROUP BY ALL
)
SELECT id, txntype, transactionstatus, txn_amount, deliveries, first_loaddate,
       floor(((SELECT epoch_us(max(loaddate)) FROM transactions_dimension) - epoch_us(created)) / 3600000000)::BIGINT
           AS open_hours
FROM ${latest_rows}
JOIN history USING (id)
WHERE transactionstatus IN ('TransactionStatus_PENDING', 'TransactionStatus_PENDING_ADVICE')
