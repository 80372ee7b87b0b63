SELECT clientid, period_start, count(*) AS transactions, count(DISTINCT walletdetailsid) AS wallets,
       ifnull(sum(txn_amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT *, created::DATE - unnest(range(7))::INT AS period_start FROM ${latest_rows})
WHERE settled AND created IS NOT NULL AND clientid IN (SELECT clientid FROM clients_dimension WHERE currentflag)
GROUP BY ALL
