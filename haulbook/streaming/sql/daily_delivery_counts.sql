SELECT operator, day, carrier_code, count(DISTINCT customer) AS deliveries
FROM {{delivery_rows}}
GROUP BY ALL
