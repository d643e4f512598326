SELECT row_no, CASE company WHEN '09' THEN 'a' ELSE 'b' END AS operator, day, customer, carrier_code,
       coalesce(CASE company WHEN '30' THEN {{mapped 'carrier_rename' | nome_transportadora}} END,
                nome_transportadora) AS carrier,
       plate, coalesce(channel, '(sem cadastro)') AS channel, weight
FROM {{invoice_rows}} LEFT JOIN {{customer_channel}} USING (customer)
WHERE uf = 'SP' AND day IS NOT NULL AND customer IS NOT NULL
  AND (company = '09' AND carrier_code IN {{listed_codes 'carrier_a'}}
       OR company = '30' AND carrier_code IN {{listed_codes 'carrier_a', 'carrier_b'}})
