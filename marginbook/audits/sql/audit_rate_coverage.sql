WITH rates AS (SELECT * REPLACE (ifnull(endedat, (SELECT clock FROM run)) AS endedat)
               FROM (SELECT DISTINCT * FROM txn_proc_cost_table)),
rated AS (
    SELECT txntype, created::DATE AS day, price, count(createdat) OVER (PARTITION BY id) AS n
    FROM ${latest_rows}
    LEFT JOIN rates ON transactiontype = txntype AND createdat <= created AND created <= endedat
    WHERE settled AND txntype IN (SELECT transactiontype FROM rates)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY createdat DESC, price DESC NULLS LAST) = 1
)
SELECT txntype, day, count(*) AS transactions, count(*) FILTER (n = 0) AS uncovered,
       count(*) FILTER (n > 1) AS overlapped, ifnull(sum(price), 0)::DECIMAL(30, 6) AS unbooked_price
FROM rated
GROUP BY ALL
