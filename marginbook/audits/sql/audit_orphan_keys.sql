WITH known (column_name, orphan_key, loaddate) AS (
    SELECT 'wallet_key', id, loaddate FROM wallets_dimension
    UNION ALL SELECT 'client_key', id, loaddate FROM clients_dimension
    UNION ALL SELECT 'employee_key', id, loaddate FROM employees_dimension
    UNION ALL SELECT 'txn_key', id, loaddate FROM transactions_dimension
),
cells AS (
    FROM ${transaction_profit} UNPIVOT (orphan_key FOR column_name IN (wallet_key, client_key, employee_key, txn_key))
)
SELECT column_name, orphan_key, count(*) AS fact_rows, sum(total_profit)::DECIMAL(28, 2) AS total_profit
FROM cells
ANTI JOIN (FROM known WHERE loaddate <= TIMESTAMP '2024-06-15') USING (column_name, orphan_key)
GROUP BY ALL
