WITH sides AS (
    SELECT 'volume_rows' AS check_name, day::VARCHAR AS period, 1 AS expected, 0 AS actual
    FROM {{volume_rows}}
    UNION ALL SELECT 'volume_rows', day::VARCHAR, 0, invoices FROM {{national_volume_job}}
    UNION ALL SELECT 'weight_bands', period, redeliveries, 0 FROM {{redelivery_by_reason}}
              WHERE operator = 'both' AND reason = 'FORA DE HORARIO' AND length(period) = 7
    UNION ALL SELECT 'weight_bands', day::VARCHAR, 0, redeliveries FROM {{redelivery_weight_band}}
              WHERE operator = 'both'
    UNION ALL SELECT 'delivery_days', day::VARCHAR, 1, 0
              FROM (SELECT DISTINCT operator, day, customer FROM {{delivery_rows}})
    UNION ALL SELECT 'delivery_days', period, 0, deliveries FROM {{redelivery_rate}}
              WHERE operator = 'both' AND length(period) = 10
    UNION ALL SELECT 'vehicle_rows', day::VARCHAR, 1, 0 FROM {{trip_rows}} WHERE trip_id IS NOT NULL
    UNION ALL SELECT 'vehicle_rows', period, 0, vehicles FROM {{trip_grains}}
              WHERE operator = 'both' AND NOT is_total AND length(period) = 7
)
SELECT check_name, left(period, 7) AS month_key, sum(expected)::BIGINT AS expected,
       sum(actual)::BIGINT AS actual, sum(expected - actual)::BIGINT AS difference
FROM sides
GROUP BY check_name, month_key
