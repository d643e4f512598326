WITH figures AS (
    SELECT 'cost_per_kg' AS series, period, cost_per_kg AS figure
    FROM {{trip_grains}} WHERE is_total AND operator = 'both'
    UNION ALL
    SELECT 'evening_cost_per_kg', period, cost_per_kg
    FROM {{segment_grains}} WHERE is_total AND segment = 'evening'
    UNION ALL
    SELECT 'redeliveries', period, redeliveries
    FROM {{redelivery_rate}} WHERE operator = 'both' AND redeliveries > 0
    UNION ALL
    SELECT unnest(['fleet_offered', 'fleet_used']), period, unnest([offered, used])
    FROM {{fleet_utilisation}}
)
SELECT series, try_cast(period AS DATE) AS day, left(period, 7) AS month_key, figure
FROM figures
WHERE length(period) = 10
QUALIFY month_key = max(month_key) OVER (PARTITION BY series)
