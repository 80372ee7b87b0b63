WITH deliveries AS (
    SELECT loaddate, n,
           floor((epoch_us(loaddate) - epoch_us(transaction_modifiedat_local)) / 1000000)::BIGINT AS lag,
           loaddate > min(loaddate) OVER (PARTITION BY id) AS again
    FROM (SELECT *, count(*) AS n FROM transactions_dimension GROUP BY ALL)
)
SELECT loaddate::DATE AS load_day, count(*) AS deliveries, sum(n - 1)::BIGINT AS copies,
       count(*) FILTER (again) AS redeliveries, count(*) FILTER (lag > 86400) AS late_rows,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag, max(lag) AS max_lag
FROM deliveries
GROUP BY ALL
