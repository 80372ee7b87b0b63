-- The fact with the attributes that the reports group by.
SELECT f.*, t.txntype, t.transactiondomain, w.walletid, c.clientid, c.industry, p.partnerid, p.profilename,
       made.full_date AS day,
       date_trunc('month', made.full_date)::DATE AS month,
       date_trunc('month', done.full_date)::DATE AS commit_month
FROM ${transaction_profit} f
JOIN ${latest_rows} t ON t.id = txn_key
LEFT JOIN wallets_dimension w ON w.id = wallet_key
LEFT JOIN clients_dimension c ON c.id = client_key
LEFT JOIN profiles_dimension p ON p.id = profile_key
LEFT JOIN date_dimension made ON made.date_id = date_txn_created_key
LEFT JOIN date_dimension done ON done.date_id = date_txn_commit_key
