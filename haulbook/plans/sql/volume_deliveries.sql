SELECT period, grouping(company) = 1 AS is_total, coalesce(company, 'TOTAL') AS company,
       count(*) AS invoices, count(DISTINCT (day, customer_key, carrier_key)) AS deliveries,
       sum(weight)::DOUBLE AS weight, sum(goods_value)::DOUBLE AS goods_value
FROM {{by_period volume_rows}}
GROUP BY period, ROLLUP (company)
