-- Settled bank payments with every matching payment and batch record, still as text.
SELECT t.*, p.processorfees, p.platformfees, b.discount AS batch_discount, b.vat, b.fees
FROM ${described_rows} t
LEFT JOIN bankpaymenttransactions p ON p.originaltransactionid = t.txndetailsid
LEFT JOIN bankpayments b USING (bankpaymentid)
WHERE settled AND kind = 'SEND_BANK_PAYMENT'
