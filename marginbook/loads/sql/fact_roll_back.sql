WITH target AS ${first_load}, batch AS ${new_rows},
states AS (
    SELECT 1 AS state, * FROM target
    UNION ALL SELECT 2, * FROM ${replaced_target}
    UNION ALL SELECT 3, * FROM (WITH run AS (SELECT TIMESTAMP '2024-08-02' AS clock) FROM ${replaced_target})
)
SELECT stage, count(id) AS fact_rows, count(DISTINCT txn_key) AS transactions,
       count(id) FILTER (id IN (SELECT id FROM target)) AS first_rows,
       ifnull(sum(s.total_profit), 0)::DECIMAL(28, 2) AS total_profit,
       ifnull(max(loaddate), TIMESTAMP '1900-01-01') AS watermark,
       count(DISTINCT (date_txn_modified_key, profile_key)) FILTER (id IS NOT NULL) AS summary_rows,
       ifnull(sum(s.total_profit), 0)::DECIMAL(28, 2) AS summary_profit
FROM (VALUES ('first', 1), ('second', 2), ('undone', 1), ('undone_again', 1), ('reloaded', 3)) stages (stage, state)
LEFT JOIN states s USING (state)
GROUP BY stage
