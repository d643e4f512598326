WITH failed AS (
    SELECT operator, period, channel, count(DISTINCT (day, customer)) AS redeliveries,
           sum(weight)::DOUBLE AS weight, sum(weight)::DOUBLE / redeliveries AS mean_weight,
           count(DISTINCT (day, customer)) FILTER (reason = 'FORA DE HORARIO') AS out_of_hours,
           coalesce(sum(weight) FILTER (reason = 'FORA DE HORARIO'), 0)::DOUBLE AS out_of_hours_weight
    FROM {{by_view redelivery_rows}} GROUP BY operator, period, channel
), served AS (
    SELECT operator, period, channel, count(DISTINCT (own_operator, day, customer)) AS visits
    FROM {{by_view delivery_rows}} GROUP BY ALL
)
SELECT failed.*, coalesce(visits, 0) AS deliveries, {{percent redeliveries | visits}} AS redelivery_pct
FROM failed LEFT JOIN served USING (operator, period, channel)
