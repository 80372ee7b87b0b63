SELECT id, loaddate, txndetailsid, txntype, network_fee, processor_fee, fees_before_vat, fees_after_vat,
       employee_discount, transaction_discount, discount, entity, protocol, price, cost_before_vat, cost_after_vat
FROM (
    SELECT *, 0 AS processor_fee, 0 AS employee_discount, 0 AS transaction_discount, 0 AS discount, 0 AS price
    FROM ${cost_network_fees}
    UNION ALL BY NAME
    SELECT *, 0 AS network_fee, 0 AS processor_fee, 0 AS fees_before_vat, 0 AS fees_after_vat,
           0 AS employee_discount, 0 AS transaction_discount, 0 AS discount, 0 AS price
    FROM ${cost_bill_share}
    UNION ALL BY NAME
    SELECT *, 0 AS network_fee, 0 AS employee_discount, 0 AS transaction_discount FROM ${cost_bank_payments}
    UNION ALL BY NAME
    SELECT *, 0 AS processor_fee FROM ${cost_sme_deposits}
)
