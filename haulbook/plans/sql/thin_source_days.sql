WITH entry AS (
    SELECT day, 'invoices_' || operator AS feed FROM {{delivery_rows}}
    UNION ALL SELECT day, 'occurrences_' || operator FROM {{charged_incidents}}
    UNION ALL SELECT day, 'trips_' || operator FROM {{trip_rows}}
    UNION ALL SELECT day, IF(offered > 0, 'fleet_offered', 'fleet_used') FROM {{fleet_rows}}
), grid AS (
    SELECT day, unnest((SELECT list(DISTINCT feed) FROM entry)) AS feed
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM entry)
)
SELECT grid.day, grid.feed, count(entry.day) AS row_count,
       quantile_disc(count(entry.day)::DOUBLE, 0.5)
           OVER (PARTITION BY grid.feed, dayofweek(grid.day)) AS usual_rows
FROM grid LEFT JOIN entry ON grid.day = entry.day AND grid.feed = entry.feed
GROUP BY grid.day, grid.feed
QUALIFY 2 * row_count < usual_rows
