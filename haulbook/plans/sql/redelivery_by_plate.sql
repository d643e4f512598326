WITH failed AS (
    SELECT operator, period, carrier, plate, reason,
           count(DISTINCT (own_operator, day, customer)) AS redeliveries
    FROM {{by_view redelivery_rows}} WHERE reason IS NOT NULL GROUP BY ALL
), served AS (
    SELECT operator, period, carrier, plate, sum(deliveries)::BIGINT AS visits
    FROM {{by_view plate_deliveries}} GROUP BY ALL
), rated AS (
    SELECT failed.*, coalesce(visits, 0) AS deliveries, 100 * redeliveries / visits AS redelivery_pct
    FROM failed LEFT JOIN served USING (operator, period, carrier, plate)
)
SELECT *, row_number() OVER (
    PARTITION BY operator, period
    ORDER BY redeliveries DESC, coalesce(redelivery_pct, 0) DESC, carrier, plate, reason) AS position
FROM rated
