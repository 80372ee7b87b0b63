SELECT DISTINCT id, loaddate, txndetailsid, txntype,
       ifnull(employeefeesvat, '0')::DECIMAL(20, 6) AS employee_vat,
       ifnull(transactionfeesvat, '0')::DECIMAL(20, 6) AS transaction_vat,
       (employee_vat + transaction_vat)::DECIMAL(20, 6) AS total_vat,
       ifnull(employeefees, if(kind = 'SEND_SME_DEPOSIT', '0', NULL))::DECIMAL(20, 6) AS employee_fees,
       ifnull(fees, if(kind = 'SEND_SME_DEPOSIT', '0', NULL))::DECIMAL(20, 6) AS transaction_fees,
       (ifnull(employee_fees, 0) + ifnull(transaction_fees, 0))::DECIMAL(20, 6) AS revenue_before_vat,
       (revenue_before_vat * (total_vat + (employeefeesvat IS NULL)::INT + (transactionfeesvat IS NULL)::INT))
           ::DECIMAL(20, 6) AS revenue_after_vat
FROM ${deposit_records}
