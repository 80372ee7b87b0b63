WITH late AS (FROM wallets_dimension WHERE loaddate > TIMESTAMP '2024-05-01'),
early AS (FROM wallets_dimension EXCEPT ALL FROM late),
target AS (WITH wallets_dimension AS (FROM early) FROM ${transaction_profit}),
affected AS (SELECT id FROM transactions_dimension WHERE walletdetailsid IN (SELECT walletid FROM late WHERE currentflag))
FROM (
    WITH run AS (SELECT TIMESTAMP '2024-08-02' AS clock),
    batch AS (FROM transactions_dimension SEMI JOIN affected USING (id))
    FROM ${replaced_target}
)
