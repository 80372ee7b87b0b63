SELECT id, loaddate, txntype, transactionstatus, isreversedflag, txn_amount
FROM transactions_dimension
WHERE loaddate IS NOT NULL
QUALIFY rank() OVER (PARTITION BY id ORDER BY date_trunc('month', loaddate) DESC) = 1
