WITH payments AS (
    SELECT txndetailsid AS details_id, count(*) AS n, count(*) FILTER (settled) AS done
    FROM ${latest_rows}
    WHERE kind = 'SEND_BANK_PAYMENT'
    GROUP BY ALL
),
records AS (
    SELECT originaltransactionid AS details_id, count(DISTINCT p) AS feeds,
           count(DISTINCT b) FILTER (b.bankpaymentid IS NOT NULL) AS batches
    FROM bankpaymenttransactions p
    LEFT JOIN bankpayments b ON b.bankpaymentid = p.bankpaymentid
    GROUP BY ALL
)
SELECT details_id, ifnull(n, 0) AS transactions, ifnull(done, 0) AS settled, ifnull(feeds, 0) AS feed_rows,
       ifnull(batches, 0) AS batch_rows,
       CASE WHEN n IS NULL THEN 'no_transaction'
            WHEN done = 0 THEN 'not_settled'
            WHEN feed_rows != 1 THEN if(feed_rows = 0, 'no_feed', 'conflicting_feed')
            WHEN batch_rows != 1 THEN if(batch_rows = 0, 'no_batch', 'conflicting_batch')
            ELSE 'matched'
       END AS outcome
FROM payments
FULL JOIN records USING (details_id)
WHERE details_id IS NOT NULL
