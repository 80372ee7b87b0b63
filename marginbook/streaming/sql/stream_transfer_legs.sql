WITH legs AS (
    SELECT DISTINCT id, kind, transactionreference, created, txn_amount
    FROM ${described_rows}
    WHERE settled AND transactiondomain = 'TransactionDomains_ON_US' AND created IS NOT NULL
)
SELECT s.id AS send_id, s.created AS sent_at, r.id AS receive_id,
       (epoch_us(r.created) - epoch_us(s.created)) // 1000 AS delay_ms,
       (s.txn_amount - r.txn_amount)::DECIMAL(18, 2) AS amount_gap
FROM (FROM legs WHERE kind = 'SEND_P2P') s
LEFT JOIN (FROM legs WHERE kind = 'RECEIVE_P2P') r
       ON r.transactionreference = s.transactionreference AND r.created BETWEEN s.created AND s.created + INTERVAL 1 HOUR
