SELECT strftime(day, '%Y-%m') AS month_key, company, region, count(*) AS records,
       min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT (carrier_key, carrier_name)) AS carriers,
       count(DISTINCT (customer_key, customer_name, uf, city)) AS locations,
       count(DISTINCT (day, customer_key, carrier_key)) AS deliveries,
       sum(invoices)::BIGINT AS invoices, sum(weight::DECIMAL(28, 3))::DOUBLE AS weight,
       sum(goods_value::DECIMAL(28, 2))::DOUBLE AS goods_value
FROM {{national_volume_job}}
GROUP BY ALL
