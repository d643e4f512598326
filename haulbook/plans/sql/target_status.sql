WITH shown AS (
    SELECT scope, period,
           {{rounded_ratio 100 * sum(weight) | sum(capacity) | 0}}::BIGINT AS occupancy,
           {{rounded_ratio 100 * sum(freight) | sum(weight) | 0}} AS cents
    FROM {{by_period scoped_trips}}
    WHERE scope IN ('a', 'b', 'both', 'evening')
    GROUP BY scope, period
)
SELECT scope, period, occupancy, occupancy - 84 AS occupancy_delta, occupancy >= 84 AS occupancy_ok,
       cents / 100 AS cost_per_kg, (cents - 67) / 100 AS cost_delta, cents <= 67 AS cost_ok
FROM shown
