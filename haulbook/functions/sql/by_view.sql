SELECT * EXCLUDE (operator), operator AS own_operator, unnest([operator, 'both']) AS operator
FROM {{by_period $1}}
