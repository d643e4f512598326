SELECT operator, period, carrier, reason, count(DISTINCT (day, customer)) AS redeliveries
FROM {{by_view redelivery_rows}}
WHERE reason IS NOT NULL
GROUP BY ALL
