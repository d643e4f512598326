SELECT customer, nome_canal AS channel
FROM (SELECT *, {{code cod_cliente}} AS customer FROM customer_registry)
WHERE customer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer ORDER BY row_no) = 1
