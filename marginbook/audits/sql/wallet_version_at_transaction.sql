SELECT t.id, w.id AS wallet_key, profileid, partnerid,
       if(w.id IS NULL, NULL, currentflag IS TRUE) AS still_current
FROM ${latest_rows} t
LEFT JOIN wallets_dimension w ON walletid = walletdetailsid AND w.loaddate <= created
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY w.loaddate DESC, w.id DESC) = 1
