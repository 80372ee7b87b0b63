SELECT stage, date_txn_created_key, loaddate, count(*) AS fact_rows, count(DISTINCT txn_key) AS transactions,
       sum(total_profit)::DECIMAL(28, 2) AS total_profit
FROM (
    SELECT unnest(['first', 'pending']) AS stage, * FROM ${first_load}
    UNION ALL SELECT 'second', * FROM ${fact_incremental_load}
)
GROUP BY ALL
