SELECT scope, period, grouping(vehicle) = 1 AS is_total, coalesce(vehicle, 'TOTAL') AS vehicle,
       count(trip_id) AS vehicles,
       {{ratio sum(stops) | count(trip_id)}} AS mean_stops,
       {{ratio sum(weight) | count(trip_id)}} AS mean_weight,
       {{percent sum(weight) | sum(capacity)}} AS occupancy_pct,
       {{ratio sum(freight) | sum(weight)}} AS cost_per_kg,
       CASE WHEN grouping(vehicle) = 1 THEN NULL
            WHEN sum(capacity) <= 0 THEN 'red'
            WHEN sum(weight) >= 0.84 * sum(capacity) THEN 'green'
            WHEN sum(weight) >= 0.6 * sum(capacity) THEN 'yellow'
            ELSE 'red' END AS badge
FROM {{by_period scoped_trips}} t
WHERE scope IS NOT NULL AND t.vehicle IS NOT NULL
GROUP BY scope, period, ROLLUP (vehicle)
