SELECT 'a' AS operator, id_viagem AS trip_id, {{day data_rota}} AS day, veiculo AS vehicle,
       {{amount peso}} * 1.1 AS weight, {{amount capac}} AS capacity,
       {{amount custo_frete}} AS freight, {{amount entregas}} AS stops,
       CASE WHEN {{amount faixa}} IN (1, 2) THEN 'short'
            WHEN {{amount faixa}} >= 3 THEN 'long' END AS km_band,
       {{clean rota}} AS route, {{clean motorista}} AS driver
FROM trips
WHERE id_viagem IS NOT NULL AND day IS NOT NULL
UNION ALL
SELECT 'b', id_viagem, {{day data_rota}} AS day, tipo_equipamento, {{amount peso_total}},
       {{amount capacidade}}, {{amount frete}}, {{amount numero_paradas}}, NULL, NULL, NULL
FROM trips_b
WHERE day IS NOT NULL
