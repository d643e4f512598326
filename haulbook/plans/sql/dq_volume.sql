WITH dated AS {{dated_invoices}}
SELECT 'fractional_customer' AS issue, customer_key AS entry, count(*) AS invoices
FROM dated WHERE customer_key != '' AND {{code customer_key}} IS NULL GROUP BY ALL
UNION ALL
SELECT 'no_carrier_code', carrier_name, count(*) FROM dated WHERE carrier_code IS NULL GROUP BY ALL
UNION ALL
SELECT 'no_region', uf, count(*)
FROM dated WHERE NOT is_internal AND {{mapped 'state_region' | uf}} IS NULL GROUP BY ALL
UNION ALL
SELECT 'shared_carrier_name', carrier_name, count(*)
FROM dated WHERE NOT is_internal GROUP BY ALL HAVING count(DISTINCT carrier_key) > 1
