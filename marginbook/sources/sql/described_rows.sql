-- Every transaction row, with shorthands that many statements use.
SELECT *,
       CASE WHEN starts_with(txntype, 'TransactionTypes_') THEN txntype[18:] END AS kind,
       transactionstatus IN ('TransactionStatus_POSTED', 'TransactionStatus_PENDING_ADVICE') AS settled,
       try(clientdetails ->> '$.clientId') AS clientid,
       transaction_createdat_local AS created,
       date_trunc('month', transaction_createdat_local)::DATE AS month
FROM transactions_dimension
