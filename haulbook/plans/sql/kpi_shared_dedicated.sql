WITH shared AS (
    SELECT operator, period, vehicles, stops, weight
    FROM {{trip_grains}} WHERE is_total AND period != 'all'
    UNION ALL
    SELECT scope, 'all', trips, stops, weight FROM {{trip_kpis}} WHERE scope IN ('a', 'b', 'both')
), sides AS (
    SELECT operator, period, coalesce(s.vehicles, 0) AS shared_vehicles,
           coalesce(s.stops, 0) AS shared_deliveries, coalesce(s.weight, 0) AS shared_weight,
           CASE WHEN operator != 'b' THEN coalesce(d.vehicles, 0) END AS dedicated_vehicles,
           CASE WHEN operator != 'b' THEN coalesce(d.deliveries, 0) END AS dedicated_deliveries,
           CASE WHEN operator != 'b' THEN coalesce(d.weight, 0) END AS dedicated_weight
    FROM shared s
    FULL JOIN (SELECT *, unnest(['a', 'both']) AS operator FROM {{dedicated_loads}}) d
    USING (operator, period)
)
SELECT operator, period, shared_vehicles, dedicated_vehicles,
       shared_vehicles + coalesce(dedicated_vehicles, 0) AS total_vehicles,
       shared_deliveries, dedicated_deliveries,
       shared_deliveries + coalesce(dedicated_deliveries, 0) AS total_deliveries,
       shared_weight, dedicated_weight,
       (shared_weight::DECIMAL(28, 7) + coalesce(dedicated_weight, 0)::DECIMAL(28, 7))::DOUBLE
           AS total_weight
FROM sides
