SELECT operator, try_cast(period AS DATE) AS day, vehicles, weight, capacity, freight, stops,
       cost_per_kg, occupancy_pct
FROM {{trip_grains}}
WHERE is_total AND operator != 'both' AND length(period) = 10
