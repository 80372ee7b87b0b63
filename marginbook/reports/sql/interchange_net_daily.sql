SELECT transaction_commitat_local::DATE AS day,
       count(*) FILTER (action = 'debit') AS debits,
       count(*) FILTER (action = 'credit') AS credits,
       count(*) - count(interchange_amount) AS null_amounts,
       ifnull(sum(interchange_amount) FILTER (action = 'debit'), 0)::DECIMAL(30, 6) AS paid,
       ifnull(sum(interchange_amount) FILTER (action = 'credit'), 0)::DECIMAL(30, 6) AS earned,
       (earned - paid)::DECIMAL(30, 6) AS net,
       sum(net) OVER (ORDER BY day)::DECIMAL(30, 6) AS running_net
FROM (SELECT *, lower(interchangeaction) AS action FROM ${latest_rows})
WHERE settled AND transactiondomain = 'TransactionDomains_OFF_US' AND action IN ('debit', 'credit')
  AND transaction_commitat_local IS NOT NULL
GROUP BY day
