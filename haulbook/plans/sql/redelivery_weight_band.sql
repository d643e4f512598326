WITH totals AS (
    SELECT operator, day, customer, sum(weight) AS kg
    FROM {{by_view redelivery_rows}}
    WHERE reason = 'FORA DE HORARIO' AND period = 'all'
    GROUP BY ALL
)
SELECT operator, day,
       CASE WHEN kg <= 20 THEN '0 a 20 kg' WHEN kg <= 50 THEN '21 a 50 kg'
            WHEN kg <= 100 THEN '51 a 100 kg' ELSE '+ 101 kg' END AS band,
       count(*) AS redeliveries, sum(kg)::DOUBLE AS weight
FROM totals
GROUP BY ALL
