WITH feed_rows (feed, fees) AS (
    SELECT 'bankpaymenttransactions', MAP {'processorfees': processorfees, 'platformfees': platformfees}
    FROM bankpaymenttransactions
    UNION ALL
    SELECT 'bankpayments', MAP {'discount': discount, 'vat': vat, 'fees': fees}
    FROM bankpayments
    UNION ALL
    SELECT 'disbursementtransactions',
           MAP {'employeefees': employeefees, 'fees': fees,
                'employeefeesvat': employeefeesvat, 'transactionfeesvat': transactionfeesvat,
                'employeefeesdiscount': employeefeesdiscount, 'transactionfeesdiscount': transactionfeesdiscount}
    FROM disbursementtransactions
),
cells AS (
    SELECT feed, line, unnest(map_keys(fees)) AS column_name, unnest(map_values(fees)) AS text
    FROM (SELECT *, row_number() OVER () AS line FROM feed_rows)
),
numbers AS (
    SELECT *, CASE WHEN regexp_full_match(text, ${fee_grammar}) THEN try_cast(trim(text) AS DECIMAL(20, 6)) END AS value
    FROM cells
),
parsed AS (SELECT *, text IS NOT NULL AND value IS NULL AS junk FROM numbers),
judged AS (SELECT *, bool_or(junk) OVER (PARTITION BY line) AS quarantined FROM parsed),
declared (feed, column_name) AS (
    SELECT 'bankpaymenttransactions', unnest(['processorfees', 'platformfees'])
    UNION ALL
    SELECT 'bankpayments', unnest(['discount', 'vat', 'fees'])
    UNION ALL
    SELECT 'disbursementtransactions',
           unnest(['employeefees', 'fees', 'employeefeesvat', 'transactionfeesvat',
                   'employeefeesdiscount', 'transactionfeesdiscount'])
)
SELECT feed,
       column_name,
       count(*) FILTER (NOT quarantined) AS accepted_rows,
       count(*) FILTER (quarantined) AS quarantined_rows,
       count(*) FILTER (junk) AS junk_values,
       count(*) FILTER (NOT quarantined AND text IS NULL) AS null_values,
       coalesce(sum(value) FILTER (NOT quarantined), 0)::DECIMAL(30, 6) AS total
FROM declared
LEFT JOIN judged USING (feed, column_name)
GROUP BY ALL
