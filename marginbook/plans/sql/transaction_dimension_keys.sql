WITH wallet AS (FROM wallets_dimension WHERE currentflag),
profile AS (FROM profiles_dimension WHERE currentflag),
employee AS (FROM employees_dimension WHERE currentflag),
client AS (FROM clients_dimension WHERE currentflag),
t AS (
    SELECT *,
           if(try(json_type(clientdetails, '$.clientId')) IN ('OBJECT', 'ARRAY', 'BOOLEAN'), NULL, clientid) AS named,
           [transaction_modifiedat_local, created, transaction_commitat_local] AS times,
           [x::DATE FOR x IN times] AS days,
           [strftime(x, '%H:%M:00') FOR x IN times] AS minutes
    FROM ${described_rows}
)
SELECT t.id AS txn_key, txndetailsid, txn_amount AS amount,
       wallet.id AS wallet_key, profile.id AS profile_key, employee.id AS employee_key, client.id AS client_key,
       d1.date_id AS date_txn_modified_key, m1.time_id AS time_txn_modified_key,
       d2.date_id AS date_txn_created_key, m2.time_id AS time_txn_created_key,
       d3.date_id AS date_txn_commit_key, m3.time_id AS time_txn_commit_key
FROM t
LEFT JOIN wallet ON wallet.walletid = t.walletdetailsid
LEFT JOIN profile ON profile.walletprofileid = wallet.profileid AND profile.partnerid = wallet.partnerid
LEFT JOIN employee
       ON employee_mobile = wallet.walletnumber AND employee_createdat_local <= created
      AND created <= employee_deletedat_local
LEFT JOIN client ON client.clientid = t.named
LEFT JOIN date_dimension d1 ON d1.full_date = days[1]
LEFT JOIN date_dimension d2 ON d2.full_date = days[2]
LEFT JOIN date_dimension d3 ON d3.full_date = days[3]
LEFT JOIN time_dimension m1 ON m1.full_time = minutes[1]
LEFT JOIN time_dimension m2 ON m2.full_time = minutes[2]
LEFT JOIN time_dimension m3 ON m3.full_time = minutes[3]
