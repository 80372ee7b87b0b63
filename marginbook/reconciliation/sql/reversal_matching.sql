WITH moves AS (FROM ${latest_rows} WHERE settled),
matched AS (
    SELECT r.id AS reversal_id, o.id AS original_id,
           (epoch_us(r.created) - epoch_us(o.created)) // 1000000 AS delay_seconds,
           (o.txn_amount - r.txn_amount)::DECIMAL(18, 2) AS amount_gap,
           if(o.id IS NULL, NULL, o.isreversedflag IS TRUE) AS original_flagged,
           r.created
    FROM moves r
    LEFT JOIN moves o
           ON o.txntype || '_REVERSAL' = r.txntype AND o.transactionreference = r.transactionreference
          AND o.created <= r.created
    WHERE r.kind IN ('ATM_CASH_OUT_REVERSAL', 'ATM_CASH_IN_REVERSAL')
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY o.created DESC, o.id) = 1
)
SELECT * EXCLUDE (created),
       if(original_id IS NULL, NULL, row_number() OVER (PARTITION BY original_id ORDER BY created, reversal_id))::INT
           AS attempt
FROM matched
