-- `target` after the fact rows of the transactions in `batch` have replaced their stored rows.
FROM target WHERE txn_key NOT IN (SELECT id FROM batch)
UNION ALL
FROM ${batch_profit}
