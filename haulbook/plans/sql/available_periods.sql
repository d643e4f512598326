WITH days AS (
    SELECT CASE scope WHEN 'both' THEN 'trips' ELSE scope END AS subject, day
    FROM {{scoped_trips}} WHERE scope IN ('both', 'evening', 'fresh')
    UNION SELECT 'redeliveries', day FROM {{redelivery_rows}}
    UNION SELECT 'fleet', day FROM {{fleet_rows}} WHERE offered = 1
)
SELECT subject, day, strftime(day, '%Y-%m') AS month_key,
       day = max(day) OVER (PARTITION BY subject, month_key) AS is_month_latest,
       day = max(day) OVER (PARTITION BY subject) AS is_latest
FROM days
