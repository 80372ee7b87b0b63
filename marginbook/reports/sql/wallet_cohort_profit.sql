WITH placed AS (
    SELECT walletid, month, total_profit, min(month) OVER (PARTITION BY walletid) AS cohort
    FROM ${described_fact}
    WHERE wallet_key IS NOT NULL AND day IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT walletid) AS cohort_wallets FROM placed GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, month)::INT AS age, cohort_wallets,
       count(DISTINCT walletid) AS active_wallets,
       sum(total_profit)::DECIMAL(28, 2) AS profit,
       sum(profit) OVER (PARTITION BY cohort ORDER BY month)::DECIMAL(28, 2) AS cumulative_profit
FROM placed
JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_wallets
