WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other FROM transactions_dimension a JOIN transactions_dimension b USING (txndetailsid)
    UNION
    SELECT a.id, b.id FROM transactions_dimension a JOIN transactions_dimension b USING (transactionreference)
),
reachable (id, other) AS (
    SELECT id, id FROM transactions_dimension
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY ALL
