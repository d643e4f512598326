SELECT scope AS operator, * EXCLUDE (scope) FROM {{scope_grains}} WHERE scope IN ('a', 'b', 'both')
