SELECT try_cast(period AS DATE) AS day, name AS carrier, offered, used, used_pct
FROM {{fleet_grains}}
WHERE dimension = 'carrier' AND period != 'all'
