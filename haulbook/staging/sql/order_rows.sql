SELECT sheet, row_no, {{day_or_serial data_saida}} AS day,
       coalesce({{number_text carro_n}}, {{clean carro_n}}) AS car,
       {{clean razao_social}} AS customer_name, {{clean cidade}} AS city, {{clean uf}} AS uf,
       {{amount peso_kg}} AS weight
FROM (SELECT 'dedicated' AS sheet, * FROM orders_dedicated
      UNION ALL SELECT 'planned', * FROM orders_planned)
WHERE carro_n IS NOT NULL AND day IS NOT NULL
