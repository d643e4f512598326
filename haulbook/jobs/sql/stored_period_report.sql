WITH lines AS (
    SELECT 'period_kpis' AS report, * FROM {{period_kpis}}
    UNION ALL BY NAME SELECT 'kpi_shared_dedicated' AS report, * FROM {{kpi_shared_dedicated}}
    UNION ALL BY NAME SELECT 'vehicle_table_with_total' AS report, * FROM {{vehicle_table_with_total}}
    UNION ALL BY NAME SELECT 'redelivery_rate' AS report, * FROM {{redelivery_rate}}
    UNION ALL BY NAME SELECT 'redelivery_by_carrier' AS report, * FROM {{redelivery_by_carrier}}
    UNION ALL BY NAME SELECT 'top_reasons' AS report, * FROM {{top_reasons}}
    UNION ALL BY NAME SELECT 'top_carrier_reasons' AS report, * FROM {{top_carrier_reasons}}
    UNION ALL BY NAME SELECT 'redelivery_by_plate' AS report, * FROM {{redelivery_by_plate}}
    UNION ALL BY NAME SELECT 'fleet_table_with_total' AS report, * FROM {{fleet_table_with_total}}
)
SELECT report, period, coalesce(operator, scope, dimension) AS scope,
       coalesce(is_total, false) AS is_total, coalesce(vehicle, carrier, name, '') AS item,
       coalesce(plate, '') AS plate, coalesce(reason, '') AS reason, position::BIGINT AS position,
       vehicles, mean_stops, mean_weight, occupancy_pct, cost_per_kg, is_fallback, total_vehicles,
       total_deliveries, total_weight, redeliveries, deliveries, redelivery_pct, share_pct, offered,
       used, used_pct, badge
FROM lines
WHERE period = 'all'
   OR period IN (SELECT unnest([day::VARCHAR, month_key]) FROM {{available_periods}} WHERE is_latest)
