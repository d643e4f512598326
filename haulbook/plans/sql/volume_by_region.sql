WITH levels AS (
    SELECT period,
           CASE grouping(region, uf, city) WHEN 0 THEN 'town' WHEN 1 THEN 'state'
                                           WHEN 3 THEN 'region' ELSE 'country' END AS level,
           coalesce(region, 'TOTAL') AS region, coalesce(uf, 'TOTAL') AS uf,
           coalesce(city, 'TOTAL') AS city, count(*) AS invoices,
           count(DISTINCT (day, customer_key, carrier_key)) AS deliveries,
           count(DISTINCT customer_key) AS customers, sum(weight)::DOUBLE AS weight,
           sum(goods_value)::DOUBLE AS goods_value
    FROM {{by_month_and_all volume_rows}}
    GROUP BY period, ROLLUP (region, uf, city)
)
SELECT place.*, {{percent place.weight | country.weight}} AS weight_pct
FROM levels place JOIN levels country ON country.period = place.period AND country.level = 'country'
