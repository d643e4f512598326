SELECT row_number() OVER (ORDER BY customer_name, city, customer_key, uf) - 1 AS location_id, *
FROM (SELECT DISTINCT customer_key, customer_name, uf, city, region FROM {{volume_rows}})
