SELECT DISTINCT id, loaddate, txndetailsid, txntype,
       n.amount::DECIMAL(20, 6) AS network_fee,
       round(n.amount, 2)::DECIMAL(20, 6) AS fees_before_vat,
       round(n.amount * n.vat, 2)::DECIMAL(20, 6) AS fees_after_vat,
       ifnull(employeefeesdiscount, '0')::DECIMAL(20, 6) AS employee_discount,
       ifnull(transactionfeesdiscount, '0')::DECIMAL(20, 6) AS transaction_discount,
       if(employeefeesdiscount IS NULL OR transactionfeesdiscount IS NULL, 0, employee_discount + transaction_discount)
           ::DECIMAL(20, 6) AS discount,
       (employee_discount + transaction_discount + fees_before_vat)::DECIMAL(20, 6) AS cost_before_vat,
       (employee_discount + transaction_discount + fees_after_vat)::DECIMAL(20, 6) AS cost_after_vat
FROM ${deposit_records} t
LEFT JOIN network_cost n ON n.transactiontype = t.txntype AND n.transactiondomain = t.transactiondomain
WHERE kind = 'SEND_SME_DEPOSIT'
