WITH failed AS (
    SELECT operator, period, carrier, count(DISTINCT (day, customer)) AS redeliveries
    FROM {{by_view redelivery_rows}} GROUP BY ALL
), served AS (
    SELECT operator, period, carrier, count(DISTINCT (own_operator, day, customer)) AS visits
    FROM {{by_view delivery_rows}} GROUP BY ALL
)
SELECT failed.*, coalesce(visits, 0) AS deliveries,
       {{rounded_ratio 100 * redeliveries | visits | 2}} AS redelivery_pct
FROM failed LEFT JOIN served USING (operator, period, carrier)
