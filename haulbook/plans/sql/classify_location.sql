WITH address AS (
    SELECT DISTINCT {{clean cidade}} AS city, {{postal_code cod_cep}} AS postal
    FROM invoices WHERE uf = 'SP'
), placed AS (
    SELECT *, regexp_split_to_array(city, '[\t-\r\x{85}\p{Z}]+') AS words,
           CASE WHEN city IN {{listed 'capital_town'}} THEN 'Capital'
                WHEN city IN {{listed 'coast_town'}} THEN 'Litoral'
                WHEN city IN {{listed 'metro_town'}} THEN 'RMSP'
                ELSE 'Interior' END AS block
    FROM address
), titled AS (
    SELECT *, array_to_string(list_transform(words, lambda word, n:
        CASE WHEN word IN ('DA', 'DAS', 'DE', 'DO', 'DOS') AND n > 1 AND n < len(words)
             THEN lower(word) ELSE word[1] || lower(word[2:]) END), ' ') AS title
    FROM placed
)
SELECT city, postal, block,
       CASE block WHEN 'Capital' THEN coalesce({{mapped 'postal_zone' | postal[:2]}}, 'Sem CEP')
                  ELSE coalesce({{mapped 'town_display' | city}}, title) END AS area
FROM titled
