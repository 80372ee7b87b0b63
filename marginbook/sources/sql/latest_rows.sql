-- The latest delivery of each transaction.
SELECT *
FROM ${described_rows}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaddate DESC NULLS LAST) = 1
