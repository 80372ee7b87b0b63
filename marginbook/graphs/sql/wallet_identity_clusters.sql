WITH RECURSIVE held AS (SELECT DISTINCT walletid, walletnumber FROM wallets_dimension WHERE walletid IS NOT NULL),
links AS (SELECT DISTINCT a.walletid, b.walletid AS other FROM held a JOIN held b USING (walletnumber)),
reachable (walletid, other) AS (
    SELECT walletid, walletid FROM held
    UNION
    SELECT reachable.walletid, links.other FROM reachable JOIN links ON links.walletid = reachable.other
)
SELECT reachable.walletid, min(other) AS cluster_id, count(DISTINCT other) AS cluster_wallets,
       count(DISTINCT walletnumber) AS cluster_numbers, count(DISTINCT staff.id) AS cluster_employees
FROM reachable
JOIN held ON held.walletid = other
LEFT JOIN (FROM employees_dimension WHERE currentflag) staff ON employee_mobile = walletnumber
GROUP BY ALL
