WITH days AS (
    SELECT walletid, day, sum(total_profit)::DECIMAL(28, 2) AS profit
    FROM ${described_fact}
    WHERE wallet_key IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT d.*,
       (sum(past.profit) FILTER (d.day - past.day < 30))::DECIMAL(28, 2) AS profit_30d,
       (count(*) FILTER (d.day - past.day < 30))::INT AS active_days_30d,
       min(nullif(d.day - past.day, 0))::INT AS days_since_previous
FROM days d
JOIN days past ON past.walletid = d.walletid AND past.day <= d.day
GROUP BY ALL
