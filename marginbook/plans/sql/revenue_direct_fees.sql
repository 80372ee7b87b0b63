SELECT DISTINCT id, loaddate, txndetailsid, txntype,
       CASE kind
            WHEN 'SEND_SME_SUBSCRIPTION_PAYMENT' THEN ifnull(txn_amount, 0)
            WHEN 'CREATE_VCN_FEES' THEN txn_amount
            WHEN 'SEND_REDEEM_SME_INADVANCE_DEPOSIT' THEN if(hasservicefees, service_fees, 0)
            ELSE service_fees
       END::DECIMAL(20, 6) AS revenue_before_vat,
       revenue_before_vat AS revenue_after_vat
FROM ${described_rows}
WHERE settled AND (
    kind IN ('BILL_PAYMENT', 'TOP_UP', 'CREATE_VCN_FEES', 'SEND_REDEEM_SME_INADVANCE_DEPOSIT')
    OR kind = 'SEND_SME_SUBSCRIPTION_PAYMENT' AND isreversedflag IS FALSE
)
