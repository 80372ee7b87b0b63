WITH lines (book, txntype, net, gross) AS (
    SELECT 'cost', txntype, cost_before_vat, cost_after_vat FROM ${cost_book}
    UNION ALL
    SELECT 'revenue', txntype, revenue_before_vat, revenue_after_vat FROM ${revenue_book}
),
-- Dividing whole millionths keeps the quotient exact.
scaled AS (SELECT *, (abs(net) * 1000000)::HUGEINT AS n, (abs(gross) * 1000000)::HUGEINT AS g FROM lines)
SELECT book, txntype,
       ((sign(net) * sign(gross) * ((200 * g + n) // nullif(2 * n, 0)))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS factor,
       count(*) AS book_rows,
       ifnull(sum(net), 0)::DECIMAL(30, 6) AS before_vat,
       ifnull(sum(gross), 0)::DECIMAL(30, 6) AS after_vat
FROM scaled
GROUP BY ALL
