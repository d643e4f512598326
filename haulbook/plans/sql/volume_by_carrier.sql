SELECT period, carrier_key, count(*) AS invoices, count(DISTINCT (day, customer_key)) AS deliveries,
       sum(weight)::DOUBLE AS weight, sum(goods_value)::DOUBLE AS goods_value,
       {{percent sum(weight) | sum(sum(weight)) OVER (PARTITION BY period)}} AS weight_pct
FROM {{by_month_and_all volume_rows}}
GROUP BY period, carrier_key
