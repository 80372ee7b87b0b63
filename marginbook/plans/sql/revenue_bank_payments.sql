SELECT DISTINCT id, loaddate, txndetailsid, txntype,
       ifnull(vat, '0')::DECIMAL(20, 6) AS bank_vat,
       bank_vat AS total_vat,
       ifnull(platformfees, '0')::DECIMAL(20, 6) AS bank_fees,
       ifnull(fees, '0')::DECIMAL(20, 6) AS revenue_before_vat,
       (revenue_before_vat * if(vat IS NULL, 1, bank_vat))::DECIMAL(20, 6) AS revenue_after_vat
FROM ${bank_payment_records}
WHERE isreversedflag IS FALSE
