WITH exported AS (
    SELECT 'trip_grains' AS record_set, period, vehicles AS control FROM {{trip_grains}}
    UNION ALL SELECT 'redelivery_by_carrier', period, redeliveries FROM {{redelivery_by_carrier}}
    UNION ALL SELECT 'fleet_grains', period, offered FROM {{fleet_grains}}
    UNION ALL SELECT 'redelivery_weight_band', day::VARCHAR, redeliveries FROM {{redelivery_weight_band}}
    UNION ALL SELECT 'geo_daily', day::VARCHAR, deliveries FROM {{geo_daily}}
)
SELECT record_set, left(period, 7) AS month_key, count(*) AS records, min(period)::DATE AS first_day,
       max(period)::DATE AS last_day, sum(control)::BIGINT AS control_total
FROM exported
WHERE length(period) = 10
GROUP BY ALL
