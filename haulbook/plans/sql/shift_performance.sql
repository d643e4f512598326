WITH worked AS (
    SELECT *, unnest([CASE route WHEN 'VESPERTINA' THEN 'evening' ELSE 'daytime' END, 'both']) AS shift
    FROM {{by_period trip_rows}}
    WHERE operator = 'a'
), sums AS (
    SELECT period, shift, coalesce(sum(weight), 0) AS kg, coalesce(sum(capacity), 0) AS room,
           coalesce(sum(freight), 0) AS paid
    FROM (SELECT period, unnest(['evening', 'daytime', 'both']) AS shift
          FROM (SELECT DISTINCT period FROM worked))
    LEFT JOIN worked USING (period, shift)
    GROUP BY period, shift
)
SELECT period, shift, kg::DOUBLE AS weight, room::DOUBLE AS capacity, paid::DOUBLE AS freight,
       CASE WHEN room > 0 OR shift = 'both' THEN {{percent kg | room}} END AS occupancy_pct,
       CASE WHEN kg > 0 OR shift = 'both' THEN {{ratio paid | kg}} END AS cost_per_kg,
       CASE WHEN room > 0 OR shift = 'both'
            THEN {{rounded_ratio 100 * kg | room | 0}} >= 84 END AS occupancy_ok,
       CASE WHEN kg > 0 OR shift = 'both' THEN {{rounded_ratio paid | kg | 2}} <= 0.67 END AS cost_ok
FROM sums
