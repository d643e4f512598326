SELECT * REPLACE (coalesce(carrier_code, {{code transp}}) AS carrier_code),
       CASE company WHEN '09' THEN 'a' ELSE 'b' END AS operator
FROM {{occurrences_matched_where true}}
WHERE motivo = 2014 AND uf = 'SP' AND company IN ('09', '30')
