WITH costs AS (
    SELECT factor, txntype, count(*) AS book_rows,
           ifnull(sum(cost_before_vat), 0)::DECIMAL(30, 6) AS cost_before_vat,
           ifnull(sum(cost_after_vat), 0)::DECIMAL(30, 6) AS cost_after_vat
    FROM (
        (WITH scenario AS (SELECT 0.90) FROM ${repriced_lines})
        UNION ALL (WITH scenario AS (SELECT 1.00) FROM ${repriced_lines})
        UNION ALL (WITH scenario AS (SELECT 1.10) FROM ${repriced_lines})
        UNION ALL (WITH scenario AS (SELECT 1.25) FROM ${repriced_lines})
    )
    GROUP BY ALL
)
SELECT costs.*, (costs.cost_before_vat - today.cost_before_vat)::DECIMAL(30, 6) AS change
FROM costs
JOIN costs today ON today.txntype = costs.txntype AND today.factor = 1
