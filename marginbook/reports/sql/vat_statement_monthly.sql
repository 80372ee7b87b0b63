SELECT commit_month AS month, txntype,
       sum(total_revenue_before_vat)::DECIMAL(28, 2) AS revenue,
       sum(total_cost_before_vat)::DECIMAL(28, 2) AS cost,
       (sum(total_revenue_after_vat) - revenue)::DECIMAL(28, 2) AS vat_charged,
       (sum(total_cost_after_vat) - cost)::DECIMAL(28, 2) AS vat_paid,
       (vat_charged - vat_paid)::DECIMAL(28, 2) AS vat_due,
       count(*) FILTER (
           total_cost_after_vat < total_cost_before_vat OR total_revenue_after_vat < total_revenue_before_vat
       ) AS negative_vat_rows
FROM ${described_fact}
GROUP BY commit_month, txntype
