SELECT operator, period, dimension, name, count(DISTINCT (own_operator, day, customer)) AS deliveries
FROM (SELECT *, unnest(['carrier', 'channel']) AS dimension, unnest([carrier, channel]) AS name
      FROM {{by_view delivery_rows}})
WHERE name IS NOT NULL
GROUP BY ALL
