WITH counts AS (
    SELECT period, sum(offered)::BIGINT AS offered, sum(used)::BIGINT AS used
    FROM (SELECT period, offered, used FROM {{by_period fleet_rows}} UNION ALL SELECT 'all', 0, 0)
    GROUP BY period
)
SELECT *, offered - used AS unused, {{rounded_ratio 100 * used | offered | 2}} AS used_pct,
       offered > 0 AND 5 * used >= 4 * offered AS on_target
FROM counts
WHERE offered > 0 OR period = 'all'
