WITH days AS (
    SELECT period, day, route = 'FRESCAL' AS is_fresh, count(*) AS trips, sum(stops) AS stops,
           sum(weight) AS kg, sum(capacity) AS room, sum(freight) AS paid
    FROM {{by_month_and_all trip_rows}}
    WHERE operator = 'a'
    GROUP BY ALL
), sides AS (
    SELECT period, is_fresh, count(*) AS days, sum(trips)::BIGINT AS trips, sum(stops) AS stops,
           count(*) FILTER ({{rounded_ratio 100 * kg | room | 0}} >= 84) AS days_on_occupancy,
           count(*) FILTER ({{rounded_ratio paid | kg | 2}} <= 0.67) AS days_on_cost,
           sum(kg) AS weight, sum(room) AS capacity, sum(paid) AS freight
    FROM days
    GROUP BY period, is_fresh
)
SELECT f.period, f.days, f.trips, f.stops::DOUBLE AS stops, f.weight::DOUBLE AS weight,
       f.freight::DOUBLE AS freight,
       {{percent f.weight | f.weight + coalesce(o.weight, 0)}} AS weight_share_pct,
       {{ratio f.stops | f.trips}} AS mean_stops,
       {{percent f.weight | f.capacity}} AS occupancy_pct,
       {{percent o.weight | o.capacity}} AS other_occupancy_pct, f.days_on_occupancy,
       {{ratio f.freight | f.weight}} AS cost_per_kg,
       {{ratio o.freight | o.weight}} AS other_cost_per_kg, f.days_on_cost,
       (f.freight - 0.67 * f.weight)::DOUBLE AS excess_freight
FROM sides f LEFT JOIN sides o ON o.period = f.period AND NOT o.is_fresh
WHERE f.is_fresh
