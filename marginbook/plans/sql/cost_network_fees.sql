SELECT DISTINCT id, loaddate, txndetailsid, txntype,
       n.amount::DECIMAL(20, 6) AS network_fee,
       round(n.amount, 2)::DECIMAL(20, 6) AS fees_before_vat,
       round(n.amount * n.vat, 2)::DECIMAL(20, 6) AS fees_after_vat,
       if(interchangeaction ILIKE 'debit', round(interchange_amount, 2) + fees_before_vat, fees_before_vat)
           ::DECIMAL(20, 6) AS cost_before_vat,
       if(interchangeaction ILIKE 'debit', round(interchange_amount, 2) + fees_after_vat, fees_before_vat)
           ::DECIMAL(20, 6) AS cost_after_vat
FROM ${described_rows} t
JOIN network_cost n ON n.transactiontype = t.txntype AND n.transactiondomain = t.transactiondomain
WHERE settled AND kind IN (
    'RECEIVE_P2P', 'ATM_CASH_OUT', 'ATM_CASH_IN', 'RECEIVE_AGENT_CASH_IN', 'RECEIVE_DEPOSIT', 'RECEIVE_EXPAYNET'
)
