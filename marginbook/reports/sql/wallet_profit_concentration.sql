SELECT walletid, profit,
       row_number() OVER ranking AS position,
       (sum(profit) OVER ranking)::DECIMAL(28, 2) AS cumulative_profit,
       (1 + 10 * (position - 1) // count(*) OVER ())::INT AS decile
FROM (
    SELECT walletid, sum(total_profit)::DECIMAL(28, 2) AS profit
    FROM ${described_fact}
    WHERE wallet_key IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY profit DESC, walletid)
