WITH load AS (
    SELECT vehicle, sum(ltl_cost - dedicated_cost) AS saving,
           (floor(greatest(sum(weight), 0))::BIGINT // greatest(sum(vehicles), 1) // 100 + 1)
               * 100 AS limit_kg
    FROM {{saving_lines}}
    GROUP BY manifest, day, vehicle
)
SELECT vehicle, count(*) AS loads, sum(saving)::DOUBLE AS saving, tried::BIGINT AS break_even_kg,
       count(*) FILTER (limit_kg <= tried) AS lighter_loads,
       coalesce(-sum(saving) FILTER (limit_kg <= tried), 0)::DOUBLE AS avoidable_loss
FROM load
JOIN (SELECT vehicle, limit_kg AS tried FROM load UNION SELECT vehicle, 0 FROM load) USING (vehicle)
GROUP BY vehicle, tried
QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY avoidable_loss DESC, tried) = 1
