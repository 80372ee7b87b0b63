WITH monthly AS (
    SELECT clientid, month, count(DISTINCT txn_key) AS transactions, count(DISTINCT employee_key) AS employees,
           sum(total_revenue_before_vat)::DECIMAL(28, 2) AS revenue, sum(total_profit)::DECIMAL(28, 2) AS profit
    FROM ${described_fact}
    WHERE client_key IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       (m.profit - earlier.profit)::DECIMAL(28, 2) AS profit_change,
       rank() OVER (PARTITION BY m.month ORDER BY m.profit DESC) AS profit_rank
FROM monthly m
LEFT JOIN monthly earlier ON earlier.clientid = m.clientid AND earlier.month + INTERVAL 1 MONTH = m.month
