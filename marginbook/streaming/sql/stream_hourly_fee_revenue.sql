SELECT date_trunc('hour', created) AS hour_start, t.txntype, count(*) AS transactions,
       ifnull(sum(revenue_before_vat), 0)::DECIMAL(30, 6) AS revenue,
       count(*) FILTER (t.loaddate > date_trunc('hour', created) + INTERVAL 24 HOUR) AS late_transactions
FROM ${latest_rows} t
JOIN (FROM ${revenue_interchange} UNION ALL FROM ${revenue_direct_fees}) r
  ON r.id = t.id AND r.loaddate IS NOT DISTINCT FROM t.loaddate
WHERE created IS NOT NULL
GROUP BY ALL
