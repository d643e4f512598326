SELECT dimension, period, name, sum(offered)::BIGINT AS offered, sum(used)::BIGINT AS used,
       {{rounded_ratio 100 * sum(used) | sum(offered) | 2}} AS used_pct
FROM (SELECT *, unnest(['carrier', 'vehicle']) AS dimension, unnest([carrier, vehicle]) AS name
      FROM {{by_period fleet_rows}})
WHERE name IS NOT NULL AND length(period) != 7
GROUP BY dimension, period, name
HAVING sum(offered) > 0
