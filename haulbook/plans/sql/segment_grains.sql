SELECT scope AS segment, * EXCLUDE (scope)
FROM {{scope_grains}}
WHERE scope IN ('evening', 'evening_tl', 'fresh')
