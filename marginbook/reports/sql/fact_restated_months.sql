WITH target AS ${first_load},
batch AS ${new_rows},
change AS (
    SELECT date_txn_created_key, total_profit, -1 AS sign FROM target WHERE txn_key IN (SELECT id FROM batch)
    UNION ALL
    SELECT date_txn_created_key, total_profit, 1 FROM ${batch_profit}
)
SELECT date_trunc('month', full_date)::DATE AS month,
       count(*) FILTER (sign < 0) AS rows_removed,
       count(*) FILTER (sign > 0) AS rows_added,
       ifnull(sum(total_profit) FILTER (sign < 0), 0)::DECIMAL(28, 2) AS profit_removed,
       ifnull(sum(total_profit) FILTER (sign > 0), 0)::DECIMAL(28, 2) AS profit_added,
       sum(sign * total_profit)::DECIMAL(28, 2) AS profit_change
FROM change
JOIN date_dimension ON date_id = date_txn_created_key
WHERE full_date < (SELECT date_trunc('month', max(loaddate)) FROM target)
GROUP BY ALL
