-- The transaction rows after the watermark of `target`.
FROM transactions_dimension
WHERE loaddate > (SELECT ifnull(max(loaddate), TIMESTAMP '1900-01-01') FROM target)
