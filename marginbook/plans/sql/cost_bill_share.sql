SELECT DISTINCT id, loaddate, txndetailsid, txntype,
       if(transactiondomain = 'TransactionDomains_OFF_US', service_fees * 0.5, 0)::DECIMAL(20, 6) AS cost_before_vat,
       cost_before_vat AS cost_after_vat
FROM ${described_rows}
WHERE settled AND kind IN ('BILL_PAYMENT', 'TOP_UP')
