SELECT row_no, day, company, carrier_key, carrier_name, customer_key, customer_name, uf, city,
       weight::DOUBLE AS weight, goods_value::DOUBLE AS goods_value
FROM {{volume_rows}}
