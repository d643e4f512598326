SELECT day, car, customer_name, arg_min(city, row_no) AS city, arg_min(uf, row_no) AS uf,
       round(sum(weight), 2)::DOUBLE AS weight
FROM {{order_rows}}
WHERE sheet = 'planned'
GROUP BY day, car, customer_name
