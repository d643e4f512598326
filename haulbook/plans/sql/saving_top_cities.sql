SELECT period, row_number() OVER (PARTITION BY period ORDER BY saving DESC, city)::INTEGER AS position,
       city, saving, 100 * saving / max(saving) OVER (PARTITION BY period) AS relative_pct
FROM {{saving_by_city}}
WHERE saving > 0
QUALIFY position <= 12
