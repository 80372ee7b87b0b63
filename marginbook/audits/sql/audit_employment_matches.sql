WITH judged AS (
    SELECT t.id, t.clientid, txn_amount,
           CASE WHEN count(w.id) = 0 THEN 'no_wallet'
                WHEN count(e.id) = 0 THEN 'no_employee'
                WHEN bool_or(created BETWEEN employee_createdat_local AND employee_deletedat_local) THEN 'matched'
                WHEN bool_or(created >= employee_createdat_local AND employee_deletedat_local IS NULL) THEN 'open_end'
                ELSE 'outside_period'
           END AS outcome
    FROM ${latest_rows} t
    LEFT JOIN (FROM wallets_dimension WHERE currentflag) w ON walletid = walletdetailsid
    LEFT JOIN (FROM employees_dimension WHERE currentflag) e ON employee_mobile = walletnumber
    WHERE settled AND kind IN ('SEND_SME_DEPOSIT', 'SEND_SME_PAYROLL_DEPOSIT')
    GROUP BY ALL
)
SELECT clientid, outcome, count(*) AS transactions, ifnull(sum(txn_amount), 0)::DECIMAL(28, 2) AS amount
FROM judged
GROUP BY ALL
