-- Settled business and payroll deposits with every matching fee record, still as text.
SELECT *
FROM ${described_rows}
LEFT JOIN disbursementtransactions ON wallettransactionreference = transactionreference
WHERE settled AND kind IN ('SEND_SME_DEPOSIT', 'SEND_SME_PAYROLL_DEPOSIT')
