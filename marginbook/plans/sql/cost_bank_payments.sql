WITH rates AS (SELECT * REPLACE (ifnull(endedat, (SELECT clock FROM run)) AS endedat) FROM txn_proc_cost_table)
SELECT DISTINCT id, loaddate, txndetailsid, txntype,
       ifnull(processorfees, '0')::DECIMAL(20, 6) AS processor_fee,
       processor_fee AS fees_before_vat,
       processor_fee AS fees_after_vat,
       ifnull(batch_discount, '0')::DECIMAL(20, 6) AS discount,
       entity,
       protocol,
       price::DECIMAL(20, 6) AS price,
       (processor_fee + discount)::DECIMAL(20, 6) AS cost_before_vat,
       cost_before_vat AS cost_after_vat
FROM ${bank_payment_records}
LEFT JOIN rates ON transactiontype = txntype AND createdat <= created AND created <= endedat
