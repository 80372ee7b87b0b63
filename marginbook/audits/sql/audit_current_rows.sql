WITH all_versions (table_name, key_1, key_2, id, currentflag) AS (
    SELECT 'wallets_dimension', walletid, NULL, id, currentflag FROM wallets_dimension
    UNION ALL SELECT 'clients_dimension', clientid, NULL, id, currentflag FROM clients_dimension
    UNION ALL SELECT 'employees_dimension', employee_mobile, clientid, id, currentflag FROM employees_dimension
    UNION ALL SELECT 'profiles_dimension', walletprofileid, partnerid, id, currentflag FROM profiles_dimension
)
SELECT table_name, key_1, key_2,
       count(*) AS versions,
       count(*) FILTER (currentflag) AS current_rows,
       count(*) - count(currentflag) AS null_flags,
       ifnull(string_agg(id, ',' ORDER BY id) FILTER (currentflag), '') AS current_ids
FROM all_versions
GROUP BY ALL
HAVING current_rows != 1
