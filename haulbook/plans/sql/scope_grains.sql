SELECT scope, period, grouping(vehicle) = 1 AS is_total,
       CASE WHEN grouping(vehicle) = 1 THEN 'TOTAL' ELSE vehicle END AS vehicle,
       count(trip_id) AS vehicles, sum(weight)::DOUBLE AS weight, sum(capacity)::DOUBLE AS capacity,
       sum(freight)::DOUBLE AS freight, sum(stops)::DOUBLE AS stops,
       {{ratio sum(freight) | sum(weight)}} AS cost_per_kg,
       {{percent sum(weight) | sum(capacity)}} AS occupancy_pct,
       {{ratio sum(stops) | count(trip_id)}} AS mean_stops,
       {{ratio sum(weight) | count(trip_id)}} AS mean_weight
FROM {{by_period scoped_trips}} t
GROUP BY scope, period, ROLLUP (vehicle)
HAVING grouping(vehicle) = 1 OR t.vehicle IS NOT NULL
