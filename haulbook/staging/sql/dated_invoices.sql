WITH labelled AS (
    SELECT row_no, day, coalesce(company, '') AS company, carrier_code,
           coalesce({{trimmed nome_transportadora}}, '(SEM TRANSPORTADORA)') AS carrier_name,
           coalesce({{number_text cod_cliente}}, '') AS customer_key,
           coalesce({{trimmed nome_cliente}}, '(SEM NOME)') AS customer_name,
           coalesce({{trimmed uf}}, '--') AS uf,
           coalesce({{trimmed cidade}}, '(SEM CIDADE)') AS city, weight, goods_value
    FROM {{invoice_rows}}
    WHERE day IS NOT NULL
)
SELECT *, coalesce(carrier_code::VARCHAR, 'S/' || carrier_name) AS carrier_key,
       coalesce({{mapped 'state_region' | uf}}, '(SEM REGIÃO)') AS region,
       upper(customer_name) IN {{listed 'internal_customer'}} AS is_internal
FROM labelled
