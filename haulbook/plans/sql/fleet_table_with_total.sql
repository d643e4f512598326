WITH lines AS (
    SELECT * EXCLUDE (period), unnest(list_distinct([period, left(period, 7)])) AS period
    FROM {{fleet_grains}}
), summed AS (
    SELECT dimension, period, grouping(name) = 1 AS is_total, coalesce(name, 'TOTAL') AS name,
           sum(offered)::BIGINT AS offered, sum(used)::BIGINT AS used,
           {{rounded_ratio 100 * sum(used) | sum(offered) | 2}} AS used_pct
    FROM lines
    GROUP BY dimension, period, ROLLUP (name)
)
SELECT *, CASE WHEN is_total THEN NULL WHEN used_pct >= 90 THEN 'green'
               WHEN used_pct >= 70 THEN 'yellow' ELSE 'red' END AS badge
FROM summed
