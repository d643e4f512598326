WITH reasons AS (
    SELECT operator, period, reason, count(DISTINCT (day, customer)) AS redeliveries
    FROM {{by_view redelivery_rows}} WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (stated), {{rounded_ratio 100 * redeliveries | stated | 2}} AS share_pct
FROM (SELECT *, sum(redeliveries) OVER (PARTITION BY operator, period) AS stated FROM reasons)
