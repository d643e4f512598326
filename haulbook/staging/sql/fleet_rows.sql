SELECT {{day data_frota}} AS day, transportadora AS carrier, {{clean veiculo}} AS vehicle,
       offered, used
FROM (SELECT *, 1 AS offered, 0 AS used FROM fleet_offered UNION ALL SELECT *, 0, 1 FROM fleet_used)
WHERE day IS NOT NULL
