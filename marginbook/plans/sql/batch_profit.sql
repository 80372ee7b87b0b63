-- The fact rows of the transactions in `batch`.
WITH combinations AS (
    SELECT *, sum(ifnull(revenue_before_vat, 0) - ifnull(cost_before_vat, 0)) AS profit
    FROM ${batch_pairings}
    GROUP BY ALL
),
spelled AS (
    SELECT *,
           (SELECT clock + INTERVAL 3 HOUR FROM run) AS loaddate,
           [length(x) || ':' || x FOR x IN [txn_key, wallet_key, profile_key, employee_key, client_key]]
           || [date_txn_modified_key, time_txn_modified_key, date_txn_created_key, time_txn_created_key,
               date_txn_commit_key, time_txn_commit_key]::VARCHAR[]
           || [amount::VARCHAR]
           || [cost_before_vat, revenue_before_vat, cost_after_vat, revenue_after_vat]::VARCHAR[] AS parts
    FROM combinations
)
SELECT md5(loaddate || '|' || array_to_string([ifnull(x, '') FOR x IN parts], '|')) AS id,
       COLUMNS('^(date|time)_txn_'),
       wallet_key, client_key, employee_key, profile_key, txn_key,
       (client_key || employee_key) IS NOT NULL AS is_employee,
       amount::DOUBLE AS amount,
       round(ifnull(COLUMNS('(.*_vat)$'), 0), 2)::DECIMAL(18, 2) AS 'total_\1',
       round(profit, 2)::DECIMAL(18, 2) AS total_profit,
       loaddate
FROM spelled
