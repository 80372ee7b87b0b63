WITH target AS ${first_load},
visible AS (FROM transactions_dimension WHERE loaddate IS NOT NULL),
fresh AS ${new_rows},
affected AS (SELECT id FROM fresh UNION SELECT id FROM visible SEMI JOIN fresh USING (txndetailsid)),
batch AS (FROM visible SEMI JOIN affected USING (id))
FROM (WITH transactions_dimension AS (FROM visible) FROM ${replaced_target})
