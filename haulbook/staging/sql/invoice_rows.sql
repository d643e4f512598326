SELECT *, {{company empresa}} AS company, {{day data_saida}} AS day,
       {{code cod_cliente}} AS customer, {{code transportadora}} AS carrier_code,
       {{plate placa}} AS plate, {{amount peso_bruto}} AS weight,
       {{amount valor_total}} AS goods_value
FROM invoices
