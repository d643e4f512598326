WITH failed AS (
    SELECT operator, period, count(DISTINCT (day, customer)) AS failures
    FROM {{by_view redelivery_rows}} GROUP BY ALL
), served AS (
    SELECT operator, period, count(DISTINCT (own_operator, day, customer)) AS visits
    FROM {{by_view delivery_rows}} GROUP BY ALL
), rated AS (
    SELECT operator, period, coalesce(failures, 0) AS redeliveries, coalesce(visits, 0) AS deliveries,
           {{rounded_ratio 100 * redeliveries | deliveries | 2}} AS redelivery_pct
    FROM failed
    FULL JOIN served USING (operator, period)
    FULL JOIN (SELECT unnest(['a', 'b', 'both']) AS operator, 'all' AS period) USING (operator, period)
)
SELECT r.*, m.redeliveries AS month_redeliveries, m.redelivery_pct AS month_pct
FROM rated r JOIN rated m ON m.operator = r.operator AND m.period = left(r.period, 7)
