WITH loaded AS (
    SELECT txn_key AS id, count(*) AS n, sum(amount::DECIMAL(18, 2)) AS amount FROM ${fact_incremental_load} GROUP BY ALL
)
SELECT month, txntype,
       count(*) AS source_transactions,
       ifnull(sum(txn_amount), 0)::DECIMAL(28, 2) AS source_amount,
       count(*) - count(n) AS missing_transactions,
       ifnull(sum(n), 0)::BIGINT AS fact_rows,
       ifnull(sum(amount), 0)::DECIMAL(28, 2) AS fact_amount,
       (fact_amount - source_amount)::DECIMAL(28, 2) AS difference
FROM ${latest_rows}
LEFT JOIN loaded USING (id)
GROUP BY month, txntype
