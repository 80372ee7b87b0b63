WITH measured AS (
    SELECT ['first', 'stopped'] AS stages, count(*) AS fact_rows, count(DISTINCT txn_key) AS transactions,
           count(DISTINCT id) AS distinct_ids, ifnull(sum(total_profit), 0)::DECIMAL(28, 2) AS total_profit,
           max(loaddate) AS watermark
    FROM ${first_load}
    UNION ALL
    SELECT ['restarted', 'repeated'], count(*), count(DISTINCT txn_key),
           count(DISTINCT id), ifnull(sum(total_profit), 0)::DECIMAL(28, 2), max(loaddate)
    FROM ${fact_incremental_load}
)
SELECT unnest(stages) AS stage, * EXCLUDE (stages)
FROM measured
