SELECT id, txntype, month, sha256('audit-2024:' || id) AS ticket, txn_amount, service_fees,
       count(*) OVER (PARTITION BY txntype, month) AS stratum_size,
       stratum_size / least(stratum_size, 25) AS weight
FROM ${latest_rows}
WHERE settled
QUALIFY row_number() OVER (PARTITION BY txntype, month ORDER BY ticket) <= 25
