SELECT month, txntype,
       row_number() OVER (PARTITION BY month, txntype ORDER BY profit, txn_key)::INT AS position,
       txn_key, walletdetailsid, profit,
       count(*) OVER (PARTITION BY month, txntype) AS losing_transactions,
       sum(profit) OVER (PARTITION BY month, txntype)::DECIMAL(28, 2) AS total_loss
FROM (SELECT txn_key, sum(total_profit)::DECIMAL(28, 2) AS profit FROM ${transaction_profit} GROUP BY ALL)
JOIN ${latest_rows} ON id = txn_key
WHERE profit < 0
QUALIFY position <= 10
