WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaddate NULLS FIRST) AS step
    FROM (SELECT DISTINCT * FROM transactions_dimension)
)
SELECT b.txntype, a.transactionstatus AS old_status, b.transactionstatus AS new_status,
       count(*) AS changes,
       count(*) FILTER (b.isreversedflag AND NOT ifnull(a.isreversedflag, false)) AS newly_reversed,
       count(*) FILTER (date_trunc('month', a.loaddate) != date_trunc('month', b.loaddate)) AS crossed_month,
       ifnull(sum(b.txn_amount), 0)::DECIMAL(28, 2) AS amount
FROM numbered a
JOIN numbered b ON a.id = b.id AND a.step + 1 = b.step
GROUP BY ALL
