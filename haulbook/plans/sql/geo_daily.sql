WITH dated AS (
    SELECT *, {{clean cidade}} AS city, {{postal_code cod_cep}} AS postal
    FROM {{invoice_rows}} WHERE uf = 'SP' AND day IS NOT NULL
), tagged AS (
    SELECT 'a' AS operator, * FROM dated
    WHERE company = '09' AND carrier_code IN {{listed_codes 'carrier_a'}}
    UNION ALL
    SELECT 'b', * FROM dated WHERE carrier_code IN {{listed_codes 'carrier_b'}}
)
SELECT operator, day, block, area, count(DISTINCT customer) AS deliveries,
       count(DISTINCT nff) AS invoices, round(sum(weight), 2)::DOUBLE AS weight
FROM tagged JOIN {{classify_location}} USING (city, postal)
GROUP BY ALL
