WITH named AS (
    SELECT *, coalesce(carrier_name, 'COD ' || carrier_code) AS export_name
    FROM {{charged_incidents}}
    LEFT JOIN {{carrier_lookup}} USING (carrier_code)
    LEFT JOIN {{customer_channel}} USING (customer)
)
SELECT operator, day, customer, invoice_no, carrier_code,
       coalesce({{mapped 'carrier_rename' | export_name}}, export_name) AS carrier, plate,
       CASE WHEN desc_just = '' THEN 'N/A' ELSE desc_just END AS reason,
       coalesce(channel, '(sem cadastro)') AS channel, {{amount peso_liquido}} AS weight
FROM named
WHERE day IS NOT NULL AND customer IS NOT NULL
  AND carrier_code IN {{listed_codes 'carrier_a', 'carrier_b'}}
