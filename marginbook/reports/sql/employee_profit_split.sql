SELECT if(trim(industry, ' ') != '', lower(trim(industry, ' ')), 'unknown') AS industry, is_employee,
       count(DISTINCT txn_key) AS transactions,
       count(DISTINCT wallet_key) AS wallets,
       count(DISTINCT client_key) AS clients,
       sum(total_revenue_before_vat)::DECIMAL(28, 2) AS revenue,
       sum(total_profit)::DECIMAL(28, 2) AS profit,
       profit::DOUBLE / nullif(wallets, 0) AS profit_per_wallet
FROM ${described_fact}
WHERE client_key IS NOT NULL
GROUP BY 1, 2
