WITH served AS (
    SELECT period AS month_key, name AS carrier, deliveries FROM {{delivery_counts}}
    WHERE operator = 'both' AND dimension = 'carrier' AND length(period) = 7
), failed AS (
    SELECT period AS month_key, carrier, redeliveries AS failures
    FROM {{redelivery_by_carrier}} WHERE operator = 'both'
), reasons AS (
    SELECT period AS month_key, carrier, first(reason ORDER BY redeliveries DESC, reason) AS top_reason
    FROM {{redelivery_by_carrier_reason}} WHERE operator = 'both' GROUP BY ALL
), fleet AS (
    SELECT strftime(day, '%Y-%m') AS month_key, carrier, sum(offered) AS offers, sum(used) AS uses
    FROM {{fleet_rows}} GROUP BY ALL
), rated AS (
    SELECT served.*, coalesce(failures, 0) AS redeliveries,
           100 * redeliveries / deliveries AS redelivery_pct
    FROM served LEFT JOIN failed USING (month_key, carrier)
), month_before AS (
    SELECT strftime((month_key || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS month_key, carrier,
           redelivery_pct AS previous_pct
    FROM rated
)
SELECT rated.*, previous_pct, top_reason, coalesce(offers, 0)::BIGINT AS offered,
       coalesce(uses, 0)::BIGINT AS used,
       rank() OVER (PARTITION BY month_key ORDER BY redelivery_pct)::INTEGER AS position
FROM rated
LEFT JOIN month_before USING (month_key, carrier)
LEFT JOIN reasons USING (month_key, carrier)
LEFT JOIN fleet USING (month_key, carrier)
