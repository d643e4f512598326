SELECT scope AS km_band, * EXCLUDE (scope, is_total)
FROM {{scope_grains}}
WHERE scope IN ('short', 'long') AND NOT is_total
