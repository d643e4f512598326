SELECT scope, count(day) AS trips, trunc(coalesce(sum(stops), 0))::BIGINT AS stops,
       round(coalesce(sum(weight), 0), 2)::DOUBLE AS weight,
       round(coalesce(sum(capacity), 0), 2)::DOUBLE AS capacity,
       round(coalesce(sum(freight), 0), 2)::DOUBLE AS freight,
       {{rounded_ratio sum(freight) | sum(weight) | 4}} AS cost_per_kg,
       {{rounded_ratio 100 * sum(weight) | sum(capacity) | 2}} AS occupancy_pct,
       80::DOUBLE AS occupancy_target, 0.67::DOUBLE AS cost_target
FROM (SELECT unnest(['a', 'b', 'both', 'evening', 'evening_tl', 'fresh']) AS scope)
LEFT JOIN {{scoped_trips}} USING (scope)
GROUP BY scope
