WITH newest AS (SELECT * EXCLUDE (kind, settled, clientid, created, month) FROM ${latest_rows})
FROM (WITH transactions_dimension AS (FROM newest) FROM ${transaction_profit})
