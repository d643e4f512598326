WITH judged AS (
    SELECT source, CASE WHEN lacks_id THEN 'no_id' WHEN {{day cell}} IS NULL THEN 'bad_date' END AS fault
    FROM (SELECT 'trips' AS source, data_rota AS cell, id_viagem IS NULL AS lacks_id FROM trips
          UNION ALL SELECT 'trips_b', data_rota, false FROM trips_b
          UNION ALL SELECT 'invoices', data_saida, false FROM invoices
          UNION ALL SELECT 'occurrences', data_inclusao, false FROM occurrences
          UNION ALL SELECT 'fleet_offered', data_frota, false FROM fleet_offered
          UNION ALL SELECT 'fleet_used', data_frota, false FROM fleet_used
          UNION ALL SELECT 'manifests', data_saida, false FROM manifests)
    UNION ALL
    SELECT source, CASE WHEN carro_n IS NULL THEN 'no_car'
                        WHEN {{day_or_serial data_saida}} IS NULL THEN 'bad_date' END
    FROM (SELECT 'orders_dedicated' AS source, * FROM orders_dedicated
          UNION ALL SELECT 'orders_planned', * FROM orders_planned)
    UNION ALL
    SELECT 'customer_registry',
           CASE WHEN customer IS NULL THEN 'bad_code'
                WHEN row_no > min(row_no) OVER (PARTITION BY customer) THEN 'repeated_code' END
    FROM (SELECT row_no, {{code cod_cliente}} AS customer FROM customer_registry)
    UNION ALL
    SELECT 'orders_pending',
           CASE WHEN {{clean cliente}} = '' THEN 'no_customer'
                WHEN {{clean municipio}} = '' AND {{clean estado}} = '' THEN 'no_place' END
    FROM orders_pending
)
SELECT source, coalesce(fault, 'kept') AS outcome, count(*) AS row_count FROM judged GROUP BY ALL
