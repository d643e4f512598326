WITH trip_months AS (
    SELECT g.*, occupancy_ok, cost_ok
    FROM {{trip_grains}} g JOIN {{target_status}} s ON s.scope = g.operator AND s.period = g.period
    WHERE is_total
), shares AS (
    SELECT operator, strftime(day, '%Y-%m') AS period, section, item, sum(quantity)::BIGINT AS quantity,
           sum(weight::DECIMAL(28, 6))::DOUBLE AS weight
    FROM (SELECT operator, day, 'out_of_hours_by_band' AS section, band AS item,
                 redeliveries AS quantity, weight
          FROM {{redelivery_weight_band}}
          UNION ALL SELECT operator, day, 'deliveries_by_block', block, deliveries, weight
          FROM {{geo_daily}})
    GROUP BY ALL
), lines AS (
    SELECT operator, period AS month_key, 'occupancy' AS section, 'TOTAL' AS item, vehicles AS quantity,
           weight, occupancy_pct AS figure, 84::DOUBLE AS target, occupancy_ok AS on_target
    FROM trip_months
    UNION ALL
    SELECT operator, period, 'cost_per_kg', 'TOTAL', vehicles, weight, cost_per_kg, 0.67, cost_ok
    FROM trip_months
    UNION ALL
    SELECT operator, period, 'redelivery', 'TOTAL', redeliveries, NULL,
           {{percent redeliveries | deliveries}}, NULL, NULL
    FROM {{redelivery_rate}}
    UNION ALL
    SELECT operator, period, 'redelivery_by_channel', channel, redeliveries, weight, redelivery_pct,
           NULL, NULL
    FROM {{redelivery_by_channel}}
    UNION ALL
    SELECT *, {{percent quantity | sum(quantity) OVER (PARTITION BY operator, period, section)}},
           NULL, NULL
    FROM shares
), month_before AS (
    SELECT operator, section, item, figure AS previous_figure,
           strftime(try_cast(month_key || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS month_key
    FROM lines WHERE length(lines.month_key) = 7
)
SELECT operator, month_key, section, item, quantity, weight, figure, previous_figure, target, on_target
FROM lines LEFT JOIN month_before USING (operator, month_key, section, item)
WHERE length(month_key) = 7
