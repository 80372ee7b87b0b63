WITH asked AS (
    FROM (
        SELECT txntype, walletdetailsid AS wallet, clientid AS client, created::DATE::VARCHAR AS created_date,
               transaction_modifiedat_local::DATE::VARCHAR AS modified_date,
               transaction_commitat_local::DATE::VARCHAR AS commit_date
        FROM ${described_rows}
    ) UNPIVOT INCLUDE NULLS (value FOR lookup IN (wallet, client, created_date, modified_date, commit_date))
),
known (suffix, offered, is_current) AS (
    SELECT 'wallet', walletid, currentflag FROM wallets_dimension
    UNION ALL SELECT 'client', clientid, currentflag FROM clients_dimension
    UNION ALL SELECT 'date', full_date::VARCHAR, true FROM date_dimension
),
matches AS (SELECT suffix, offered, count(*) FILTER (is_current) AS n FROM known GROUP BY ALL)
SELECT lookup, txntype,
       if(value IS NULL, 'no_value', if(n IS NULL, 'unknown', ['not_current', 'resolved', 'ambiguous'][least(n, 2) + 1]))
           AS outcome,
       count(*) AS source_rows,
       count(DISTINCT value) AS distinct_values
FROM asked
LEFT JOIN matches ON offered = value AND suffix = split_part(lookup, '_', -1)
GROUP BY ALL
