-- By month and type, the cost lines, payments without a rate and profit at the clock of `run`.
WITH rates AS (SELECT * REPLACE (ifnull(endedat, (SELECT clock FROM run)) AS endedat) FROM txn_proc_cost_table),
parts AS (
    SELECT id, 1 AS line FROM ${cost_book}
    UNION ALL BY NAME
    SELECT DISTINCT id, 1 AS without_rate
    FROM (FROM ${described_rows} WHERE settled AND kind = 'SEND_BANK_PAYMENT')
    ANTI JOIN rates ON transactiontype = txntype AND createdat <= created AND created <= endedat
    UNION ALL BY NAME
    SELECT txn_key AS id, total_profit FROM ${transaction_profit}
)
SELECT (SELECT clock FROM run) AS run_clock, month, txntype, count(line) AS cost_rows, count(without_rate) AS unrated,
       sum(total_profit)::DECIMAL(28, 2) AS profit
FROM parts JOIN ${latest_rows} USING (id)
GROUP BY month, txntype
