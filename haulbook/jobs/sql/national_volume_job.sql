SELECT day, company, carrier_key, carrier_name, carrier_label, customer_key, customer_name, uf, city,
       region, count(*) AS invoices, round(sum(weight), 3)::DOUBLE AS weight,
       round(sum(goods_value), 2)::DOUBLE AS goods_value
FROM {{volume_rows}} JOIN {{volume_carriers}} USING (carrier_key, carrier_name)
GROUP BY ALL
