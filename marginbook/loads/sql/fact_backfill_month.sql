WITH loaded AS ${fact_incremental_load}
FROM (
    WITH run AS (SELECT TIMESTAMP '2024-08-02' AS clock),
    target AS (FROM loaded),
    batch AS (FROM transactions_dimension WHERE id IN (SELECT id FROM ${described_rows} WHERE month = '2024-03-01'))
    FROM ${replaced_target}
)
