SELECT 'planned' AS status, count(*) AS deliveries,
       coalesce(sum(weight::DECIMAL(28, 2)), 0)::DOUBLE AS weight
FROM {{planned_deliveries}}
UNION ALL
SELECT 'pending', count(*), coalesce(sum(weight::DECIMAL(28, 2)), 0)::DOUBLE
FROM {{pending_deliveries}}
