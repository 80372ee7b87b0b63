SELECT date_txn_modified_key, profile_key,
       count(*) AS fact_rows,
       sum(total_cost_before_vat)::DECIMAL(28, 2) AS cost,
       sum(total_revenue_before_vat)::DECIMAL(28, 2) AS revenue,
       sum(total_profit)::DECIMAL(28, 2) AS profit
FROM ${fact_incremental_load}
GROUP BY ALL
