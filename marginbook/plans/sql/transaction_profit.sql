WITH batch AS (FROM transactions_dimension)
FROM ${batch_profit}
