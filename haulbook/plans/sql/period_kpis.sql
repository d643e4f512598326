WITH grid AS (
    SELECT period, unnest(['a', 'b', 'both']) AS operator
    FROM (SELECT period FROM {{by_period available_periods}} UNION SELECT 'all')
)
SELECT operator, period, t.vehicles IS NULL AND period != 'all' AS is_fallback,
       coalesce(t.vehicles, k.trips) AS vehicles, coalesce(t.stops, k.stops) AS stops,
       coalesce(t.weight, k.weight) AS weight,
       coalesce(t.occupancy_pct, k.occupancy_pct) AS occupancy_pct,
       coalesce(t.cost_per_kg, k.cost_per_kg) AS cost_per_kg,
       coalesce(redeliveries, 0) AS redeliveries, coalesce(deliveries, 0) AS deliveries,
       coalesce(offered, 0) AS offered, coalesce(used, 0) AS used
FROM grid
JOIN {{trip_kpis}} k ON k.scope = grid.operator
LEFT JOIN (FROM {{trip_grains}} WHERE is_total AND period != 'all') t USING (operator, period)
LEFT JOIN {{redelivery_rate}} USING (operator, period)
LEFT JOIN {{fleet_utilisation}} USING (period)
