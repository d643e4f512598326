SELECT operator, day, carrier, plate, count(DISTINCT customer) AS deliveries
FROM {{delivery_rows}}
SEMI JOIN (FROM {{redelivery_rows}} WHERE reason IS NOT NULL) USING (operator, carrier, plate)
GROUP BY ALL
