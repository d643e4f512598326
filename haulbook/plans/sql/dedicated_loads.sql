WITH loads AS (SELECT * FROM {{by_period order_rows}} WHERE sheet = 'dedicated')
SELECT period, round(sum(weight), 2)::DOUBLE AS weight, count(DISTINCT (day, car)) AS vehicles,
       count(DISTINCT (day, car, customer_name)) AS deliveries
FROM loads
GROUP BY period
UNION ALL
SELECT 'all', 0, 0, 0 WHERE NOT EXISTS (FROM loads)
