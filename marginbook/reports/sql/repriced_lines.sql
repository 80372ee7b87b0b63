-- The tariff-based cost lines with all tariffs scaled by the factor in `scenario`.
WITH scaled AS (SELECT * REPLACE (round(amount * (FROM scenario), 4) AS amount) FROM network_cost)
SELECT (FROM scenario) AS factor, txntype, cost_before_vat, cost_after_vat
FROM (WITH network_cost AS (FROM scaled) FROM ${cost_network_fees} UNION ALL BY NAME FROM ${cost_sme_deposits})
