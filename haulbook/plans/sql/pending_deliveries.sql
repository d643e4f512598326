SELECT {{clean cliente}} AS customer_name, {{clean municipio}} AS city, {{clean estado}} AS uf,
       round({{amount replace(replace(entrega_peso, '.', ''), ',', '.')}}, 2)::DOUBLE AS weight
FROM orders_pending
WHERE customer_name != '' AND (city != '' OR uf != '')
