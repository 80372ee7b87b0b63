-- The fact rows that a monthly run adds. The first run, in February, takes everything delivered before it.
WITH delivered AS (FROM transactions_dimension WHERE loaddate <= (SELECT clock + INTERVAL 3 HOUR FROM run)),
batch AS (
    FROM delivered
    WHERE (SELECT month(clock) = 2 FROM run) OR loaddate > (SELECT clock - INTERVAL 1 MONTH + INTERVAL 3 HOUR FROM run)
)
FROM (WITH transactions_dimension AS (FROM delivered) FROM ${batch_profit})
