WITH records AS (
    SELECT wallettransactionreference AS transactionreference,
           [employeefees, fees, employeefeesdiscount, transactionfeesdiscount, employeefeesvat, transactionfeesvat] AS texts,
           ${fee_grammar} AS grammar
    FROM (SELECT DISTINCT * FROM disbursementtransactions)
),
charges AS (
    SELECT transactionreference,
           count(*) > 1 OR bool_or(len([x FOR x IN texts IF NOT regexp_full_match(x, grammar)]) > 0) AS in_dispute,
           any_value([ifnull(try_cast(trim(x) AS DECIMAL(28, 12)), 0) FOR x IN texts]) AS amounts
    FROM records
    GROUP BY ALL
)
SELECT clientid, month, count(*) AS deposits, count(*) - count(in_dispute) AS missing,
       count(*) FILTER (in_dispute) AS disputed,
       ifnull(sum(amounts[1] + amounts[2]) FILTER (NOT in_dispute), 0)::DECIMAL(30, 6) AS fees,
       ifnull(sum(amounts[3] + amounts[4]) FILTER (NOT in_dispute), 0)::DECIMAL(30, 6) AS discounts
FROM ${latest_rows}
LEFT JOIN charges USING (transactionreference)
WHERE settled AND kind IN ('SEND_SME_DEPOSIT', 'SEND_SME_PAYROLL_DEPOSIT')
GROUP BY ALL
