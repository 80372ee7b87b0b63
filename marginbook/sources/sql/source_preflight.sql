WITH source_rows (table_name, key, whole) AS (
    SELECT 'transactions_dimension', id::VARCHAR, to_json(t) FROM transactions_dimension t
    UNION ALL SELECT 'wallets_dimension', id::VARCHAR, to_json(t) FROM wallets_dimension t
    UNION ALL SELECT 'clients_dimension', id::VARCHAR, to_json(t) FROM clients_dimension t
    UNION ALL SELECT 'employees_dimension', id::VARCHAR, to_json(t) FROM employees_dimension t
    UNION ALL SELECT 'profiles_dimension', id::VARCHAR, to_json(t) FROM profiles_dimension t
    UNION ALL SELECT 'date_dimension', date_id::VARCHAR, to_json(t) FROM date_dimension t
    UNION ALL SELECT 'time_dimension', time_id::VARCHAR, to_json(t) FROM time_dimension t
    UNION ALL SELECT 'network_cost', transactiontype::VARCHAR, to_json(t) FROM network_cost t
    UNION ALL SELECT 'txn_proc_cost_table', transactiontype::VARCHAR, to_json(t) FROM txn_proc_cost_table t
    UNION ALL SELECT 'bankpaymenttransactions', originaltransactionid, to_json(t) FROM bankpaymenttransactions t
    UNION ALL SELECT 'bankpayments', bankpaymentid::VARCHAR, to_json(t) FROM bankpayments t
    UNION ALL SELECT 'disbursementtransactions', wallettransactionreference, to_json(t) FROM disbursementtransactions t
),
per_key AS (SELECT table_name, key, count(*) AS n, count(DISTINCT whole) AS different FROM source_rows GROUP BY ALL),
declared (table_name) AS (
    SELECT unnest([
        'transactions_dimension', 'wallets_dimension', 'clients_dimension', 'employees_dimension',
        'profiles_dimension', 'date_dimension', 'time_dimension', 'network_cost', 'txn_proc_cost_table',
        'bankpaymenttransactions', 'bankpayments', 'disbursementtransactions'
    ])
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(different), 0)::BIGINT AS distinct_rows,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
       count(key) FILTER (n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS largest_key_rows
FROM declared
LEFT JOIN per_key USING (table_name)
GROUP BY ALL
