-- The fact after a first run on 1 April.
WITH delivered AS (FROM transactions_dimension WHERE loaddate <= TIMESTAMP '2024-04-01 03:00:00')
FROM (
    WITH run AS (SELECT TIMESTAMP '2024-04-01' AS clock), transactions_dimension AS (FROM delivered)
    FROM ${transaction_profit}
)
