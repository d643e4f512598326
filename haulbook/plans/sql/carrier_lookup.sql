SELECT carrier_code, arg_min(nome_transportadora, row_no) AS carrier_name
FROM {{invoice_rows}}
WHERE carrier_code IS NOT NULL AND nome_transportadora IS NOT NULL
GROUP BY carrier_code
