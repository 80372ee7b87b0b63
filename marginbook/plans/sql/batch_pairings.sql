-- Every pairing of a key row of the transactions in `batch` with a cost line and a revenue line.
WITH key_rows AS (WITH transactions_dimension AS (FROM batch) FROM ${transaction_dimension_keys})
SELECT k.* EXCLUDE (txndetailsid), cost_before_vat, revenue_before_vat, cost_after_vat, revenue_after_vat
FROM key_rows k
LEFT JOIN ${cost_book} c ON c.txndetailsid = k.txndetailsid
LEFT JOIN ${revenue_book} r ON r.txndetailsid = k.txndetailsid
