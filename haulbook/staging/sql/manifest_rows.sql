SELECT {{day data_saida}} AS day, coalesce({{trimmed num_romaneio}}, '') AS manifest,
       {{clean modelo_veiculo}} AS vehicle, {{clean cidade}} AS city, {{amount qtd_nf}} AS invoices,
       {{amount qtd_veiculos}} AS vehicles, {{amount peso_bruto}} AS weight,
       {{amount valor_total_merc}} AS goods_value, {{amount frete_dedicado}} AS dedicated_cost,
       {{amount frete_fracionado}} AS ltl_cost
FROM manifests
WHERE day IS NOT NULL
