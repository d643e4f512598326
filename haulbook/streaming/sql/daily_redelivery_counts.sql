SELECT operator, day, carrier, count(*) AS occurrences, count(DISTINCT customer) AS redeliveries,
       sum(weight)::DOUBLE AS weight
FROM {{redelivery_rows}}
GROUP BY ALL
