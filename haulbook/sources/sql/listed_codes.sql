SELECT listed_code
FROM (SELECT {{code entry}} AS listed_code FROM rule_lists WHERE list_name IN ($1))
WHERE listed_code IS NOT NULL
