WITH fact AS MATERIALIZED ${transaction_profit},
dimensions (prefix, dimension) AS (
    VALUES ('date', 'date_dimension'), ('time', 'time_dimension'), ('wallet', 'wallets_dimension'),
           ('client', 'clients_dimension'), ('employee', 'employees_dimension'), ('profile', 'profiles_dimension'),
           ('txn', 'transactions_dimension')
),
known (prefix, value) AS (
    SELECT 'date', date_id::VARCHAR FROM date_dimension
    UNION ALL SELECT 'time', time_id::VARCHAR FROM time_dimension
    UNION ALL SELECT 'wallet', id FROM wallets_dimension
    UNION ALL SELECT 'client', id FROM clients_dimension
    UNION ALL SELECT 'employee', id FROM employees_dimension
    UNION ALL SELECT 'profile', id FROM profiles_dimension
    UNION ALL SELECT 'txn', id FROM transactions_dimension
),
holders AS (SELECT *, count(*) AS n FROM known GROUP BY ALL),
-- A row without keys keeps the checks of an empty fact in the report.
keys AS (SELECT COLUMNS('_key$')::VARCHAR FROM fact UNION ALL BY NAME SELECT NULL AS txn_key),
cells AS (FROM keys UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(*))))
SELECT 'not_null' AS check_name, 'id' AS subject, count(*) AS checked, count(*) - count(id) AS violations,
       true AS blocking
FROM fact
UNION ALL
SELECT 'unique', 'id', (SELECT count(*) FROM fact), count(id), true
FROM (SELECT id FROM fact GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'foreign_key', subject, count(cells.value), count(cells.value) - count(n), false
FROM cells
LEFT JOIN holders ON holders.value = cells.value AND prefix = split_part(subject, '_', 1)
GROUP BY subject
UNION ALL
SELECT 'many_to_one', dimension, count(n), count(*) FILTER (n > 1), false
FROM dimensions
LEFT JOIN holders USING (prefix)
GROUP BY dimension
