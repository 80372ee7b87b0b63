SELECT DISTINCT id, loaddate, txndetailsid, txntype,
       CASE WHEN kind = 'SEND_P2P'
            THEN if(credit AND transactiondomain = 'TransactionDomains_OFF_US', interchange_amount, 0)
            WHEN credit AND hasservicefees THEN service_fees + interchange_amount
            ELSE ifnull(service_fees, 0)
       END::DECIMAL(20, 6) AS revenue_before_vat,
       revenue_before_vat AS revenue_after_vat
FROM (SELECT *, interchangeaction ILIKE 'credit' AS credit FROM ${described_rows})
WHERE settled AND regexp_full_match(kind, 'SEND_P2P|ATM_CASH_(OUT|IN)(_REVERSAL)?')
