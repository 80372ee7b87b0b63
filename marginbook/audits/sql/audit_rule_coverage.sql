WITH costs AS (
    SELECT id, loaddate, bool_or(cost_before_vat + cost_after_vat IS NULL) AS unpriced FROM ${cost_book} GROUP BY ALL
),
revenues AS (
    SELECT id, loaddate, bool_or(revenue_before_vat + revenue_after_vat IS NULL) AS unpriced
    FROM ${revenue_book}
    GROUP BY ALL
)
SELECT txntype, transactiondomain,
       count(*) AS transactions,
       ifnull(sum(txn_amount), 0)::DECIMAL(28, 2) AS amount,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM network_cost) n
        WHERE n.transactiontype = t.txntype AND n.transactiondomain = t.transactiondomain) AS tariffs,
       count(*) - count(c.id) AS no_cost,
       count(*) FILTER (c.unpriced) AS null_cost,
       count(*) - count(r.id) AS no_revenue,
       count(*) FILTER (r.unpriced) AS null_revenue
FROM ${latest_rows} t
LEFT JOIN costs c ON c.id = t.id AND c.loaddate IS NOT DISTINCT FROM t.loaddate
LEFT JOIN revenues r ON r.id = t.id AND r.loaddate IS NOT DISTINCT FROM t.loaddate
WHERE settled
GROUP BY txntype, transactiondomain
