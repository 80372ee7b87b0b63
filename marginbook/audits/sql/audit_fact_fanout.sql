WITH batch AS (FROM transactions_dimension),
sharing AS (SELECT a.id FROM batch a JOIN batch b ON a.txndetailsid = b.txndetailsid AND a.id != b.id)
SELECT *, txn_key IN (FROM sharing) AS shares_details
FROM (SELECT id AS txn_key, count(*) AS source_rows FROM batch GROUP BY ALL)
JOIN (SELECT txn_key, count(*) AS key_rows FROM ${transaction_dimension_keys} GROUP BY ALL) USING (txn_key)
JOIN (SELECT txn_key, count(*) AS pairings FROM ${batch_pairings} GROUP BY ALL) USING (txn_key)
JOIN (
    SELECT txn_key, count(*) AS fact_rows, sum(total_profit)::DECIMAL(28, 2) AS total_profit,
           sum(total_revenue_before_vat - total_cost_before_vat)::DECIMAL(28, 2) AS listed_margin
    FROM ${batch_profit}
    GROUP BY ALL
) USING (txn_key)
WHERE pairings > 1
