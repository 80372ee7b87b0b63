WITH costs AS (
    SELECT id, loaddate, max(ifnull(cost_before_vat, 0)) AS highest, count(*) AS n FROM ${cost_book} GROUP BY ALL
),
revenues AS (
    SELECT id, loaddate, min(ifnull(revenue_before_vat, 0)) AS lowest, count(*) AS n FROM ${revenue_book} GROUP BY ALL
)
SELECT t.id, month, txntype,
       round(ifnull(highest, 0), 2)::DECIMAL(18, 2) AS cost,
       round(ifnull(lowest, 0), 2)::DECIMAL(18, 2) AS revenue,
       round(ifnull(lowest, 0) - ifnull(highest, 0), 2)::DECIMAL(18, 2) AS margin,
       ifnull(c.n > 1 OR r.n > 1, false) AS ambiguous
FROM ${latest_rows} t
LEFT JOIN costs c ON c.id = t.id AND c.loaddate IS NOT DISTINCT FROM t.loaddate
LEFT JOIN revenues r ON r.id = t.id AND r.loaddate IS NOT DISTINCT FROM t.loaddate
