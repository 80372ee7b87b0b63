WITH batch_fees AS (
    SELECT bankpaymentid, round(max(try_cast(trim(fees) AS DECIMAL(28, 12))), 2)::DECIMAL(18, 2) AS batch_fee
    FROM bankpayments
    WHERE regexp_full_match(fees, ${fee_grammar}) AND try_cast(trim(fees) AS DOUBLE) >= 0
    GROUP BY ALL
),
members AS (
    SELECT DISTINCT bankpaymentid, id, batch_fee, (100 * batch_fee)::HUGEINT AS fee, (100 * txn_amount)::HUGEINT AS cents
    FROM ${latest_rows}
    JOIN bankpaymenttransactions ON originaltransactionid = txndetailsid
    JOIN batch_fees USING (bankpaymentid)
    WHERE settled AND kind = 'SEND_BANK_PAYMENT' AND NOT isreversedflag AND txn_amount > 0
),
shares AS (
    SELECT *, sum(cents) OVER (PARTITION BY bankpaymentid) AS volume, fee * cents // volume AS whole,
           fee * cents % volume AS rest
    FROM members
)
SELECT bankpaymentid, id, count(*) OVER batch AS payments, batch_fee,
       ((whole + (row_number() OVER (batch ORDER BY rest DESC, id) <= fee - sum(whole) OVER batch)::INT)
           ::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS allocated_fee
FROM shares
WINDOW batch AS (PARTITION BY bankpaymentid)
