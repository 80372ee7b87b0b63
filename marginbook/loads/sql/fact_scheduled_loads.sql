WITH written AS MATERIALIZED (
    (WITH run AS (SELECT TIMESTAMP '2024-02-01' AS clock) FROM ${monthly_batch})
    UNION ALL (WITH run AS (SELECT TIMESTAMP '2024-03-01' AS clock) FROM ${monthly_batch})
    UNION ALL (WITH run AS (SELECT TIMESTAMP '2024-04-01' AS clock) FROM ${monthly_batch})
    UNION ALL (WITH run AS (SELECT TIMESTAMP '2024-05-01' AS clock) FROM ${monthly_batch})
    UNION ALL (WITH run AS (SELECT TIMESTAMP '2024-06-01' AS clock) FROM ${monthly_batch})
    UNION ALL (WITH run AS (SELECT TIMESTAMP '2024-07-01' AS clock) FROM ${monthly_batch})
    UNION ALL (WITH run AS (SELECT TIMESTAMP '2024-08-01' AS clock) FROM ${monthly_batch})
),
lives AS (
    SELECT txn_key, loaddate - INTERVAL 3 HOUR AS added, count(*) AS n, sum(total_profit) AS profit,
           lead(loaddate - INTERVAL 3 HOUR) OVER (PARTITION BY txn_key ORDER BY loaddate) AS removed
    FROM written
    GROUP BY txn_key, loaddate
),
runs (run_clock) AS (FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-08-01', INTERVAL 1 MONTH))
SELECT run_clock,
       if(month(run_clock) = 2, 'full', 'incremental') AS mode,
       if(month(run_clock) = 2, NULL,
          ifnull(max(added) FILTER (added < run_clock) + INTERVAL 3 HOUR, TIMESTAMP '1900-01-01')) AS watermark,
       ifnull(sum(n) FILTER (added = run_clock), 0)::BIGINT AS batch_rows,
       count(*) FILTER (added = run_clock) AS batch_keys,
       ifnull(sum(n) FILTER (removed = run_clock), 0)::BIGINT AS removed_rows,
       ifnull(sum(n) FILTER (removed IS NULL OR removed > run_clock), 0)::BIGINT AS target_rows,
       ifnull(sum(profit) FILTER (removed IS NULL OR removed > run_clock), 0)::DECIMAL(28, 2) AS target_profit
FROM runs
LEFT JOIN lives ON added <= run_clock
GROUP BY run_clock
