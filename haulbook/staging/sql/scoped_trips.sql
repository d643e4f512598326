SELECT *, unnest([
    operator, 'both', km_band,
    CASE WHEN route = 'VESPERTINA' THEN 'evening' END,
    CASE WHEN route = 'VESPERTINA' AND driver = 'TL' THEN 'evening_tl' END,
    CASE WHEN route = 'FRESCAL' THEN 'fresh' END]) AS scope
FROM {{trip_rows}}
