SELECT day, txntype, transactiondomain,
       count(DISTINCT txn_key) AS transactions,
       sum(total_cost_before_vat)::DECIMAL(28, 2) AS cost,
       sum(total_revenue_before_vat)::DECIMAL(28, 2) AS revenue,
       sum(total_profit)::DECIMAL(28, 2) AS profit,
       if(day IS NULL, NULL, sum(profit) OVER (PARTITION BY month, txntype, transactiondomain ORDER BY day))
           ::DECIMAL(28, 2) AS month_to_date_profit
FROM ${described_fact}
GROUP BY month, day, txntype, transactiondomain
