SELECT (3 - grouping(partnerid) - grouping(profilename) - grouping(month))::INT AS level, partnerid, profilename, month,
       count(DISTINCT txn_key) AS transactions,
       count(DISTINCT wallet_key) AS wallets,
       sum(total_revenue_before_vat)::DECIMAL(28, 2) AS revenue,
       sum(total_profit)::DECIMAL(28, 2) AS profit
FROM ${described_fact}
GROUP BY ROLLUP (partnerid, profilename, month)
HAVING count(*) > 0
