SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY entry) - 1 AS entry_code
FROM (
    SELECT DISTINCT
        unnest(['day', 'company', 'customer_key', 'customer_name', 'uf', 'city', 'region']) AS dimension,
        unnest([day::VARCHAR, company, customer_key, customer_name, uf, city, region]) AS entry
    FROM {{volume_rows}}
)
