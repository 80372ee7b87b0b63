WITH was AS (SELECT * EXCLUDE (id, loaddate) FROM ${fact_incremental_load}),
now AS (SELECT * EXCLUDE (id, loaddate) FROM ${transaction_profit}),
differing AS (SELECT DISTINCT txn_key FROM ((FROM was EXCEPT ALL FROM now) UNION ALL (FROM now EXCEPT ALL FROM was)))
SELECT txn_key,
       if(a.n IS NULL, 'added', 'changed') AS change,
       ifnull(a.n, 0) AS rows_before,
       ifnull(b.n, 0) AS rows_after,
       ifnull(a.profit, 0)::DECIMAL(28, 2) AS profit_before,
       ifnull(b.profit, 0)::DECIMAL(28, 2) AS profit_after
FROM differing
LEFT JOIN (SELECT txn_key, count(*) AS n, sum(total_profit) AS profit FROM was GROUP BY ALL) a USING (txn_key)
LEFT JOIN (SELECT txn_key, count(*) AS n, sum(total_profit) AS profit FROM now GROUP BY ALL) b USING (txn_key)
