SELECT runs.*, (runs.profit - usual.profit)::DECIMAL(28, 2) AS change
FROM (
    FROM (WITH run AS (SELECT TIMESTAMP '2024-05-25' AS clock) FROM ${priced_at_clock})
    UNION ALL FROM (WITH run AS (SELECT TIMESTAMP '2024-06-15' AS clock) FROM ${priced_at_clock})
    UNION ALL FROM (WITH run AS (SELECT TIMESTAMP '2025-01-01' AS clock) FROM ${priced_at_clock})
) runs
JOIN ${priced_at_clock} usual
ON runs.month IS NOT DISTINCT FROM usual.month AND runs.txntype IS NOT DISTINCT FROM usual.txntype
