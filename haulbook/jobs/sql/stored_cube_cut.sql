WITH cells AS (
    SELECT *, max(day) OVER () - day < 45 AS is_recent FROM {{national_volume_job}}
), cuts AS (
    SELECT 'whole' AS cut, * FROM cells
    UNION ALL SELECT 'recent', * FROM cells WHERE is_recent
    UNION ALL SELECT 'recent_south', * FROM cells
    WHERE is_recent AND company IN ('09', '30') AND region IN ('Sudeste', 'Sul')
)
SELECT cut, ['carrier_state', 'carrier', 'total'][1 + grouping(carrier_key) + grouping(uf)] AS level,
       coalesce(carrier_key, 'TOTAL') AS carrier_key, coalesce(uf, 'TOTAL') AS uf,
       sum(invoices)::BIGINT AS invoices,
       count(DISTINCT (day, customer_key, cuts.carrier_key)) AS deliveries,
       count(DISTINCT customer_key) AS customers, sum(weight::DECIMAL(28, 3))::DOUBLE AS weight,
       sum(goods_value::DECIMAL(28, 2))::DOUBLE AS goods_value
FROM cuts
GROUP BY cut, ROLLUP (cuts.carrier_key, cuts.uf)
