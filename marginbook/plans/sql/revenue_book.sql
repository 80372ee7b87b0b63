WITH lines AS (
    FROM ${revenue_bank_payments}
    UNION ALL BY NAME SELECT *, true AS deposit FROM ${revenue_disbursements}
    UNION ALL BY NAME FROM ${revenue_interchange}
    UNION ALL BY NAME FROM ${revenue_direct_fees}
)
SELECT id, loaddate, txndetailsid, txntype,
       ifnull(employee_vat, 0) AS employee_vat,
       ifnull(transaction_vat, 0) AS transaction_vat,
       ifnull(bank_vat, 0) AS bank_vat,
       ifnull(total_vat, 0) AS total_vat,
       if(deposit, employee_fees, 0) AS employee_fees,
       if(deposit, transaction_fees, 0) AS transaction_fees,
       ifnull(bank_fees, 0) AS bank_fees,
       revenue_before_vat,
       revenue_after_vat
FROM lines
