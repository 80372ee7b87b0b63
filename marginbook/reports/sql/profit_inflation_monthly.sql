SELECT month, txntype,
       count(*) AS transactions,
       count(*) FILTER (profit <> margin) AS misstated,
       sum(profit)::DECIMAL(28, 2) AS reported_profit,
       sum(margin)::DECIMAL(28, 2) AS own_margin,
       (sum(profit) - sum(margin))::DECIMAL(28, 2) AS inflation
FROM ${transaction_own_margin}
JOIN (SELECT txn_key AS id, sum(total_profit) AS profit FROM ${transaction_profit} GROUP BY txn_key) USING (id)
GROUP BY ALL
