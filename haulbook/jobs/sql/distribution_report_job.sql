WITH kpis AS {{trip_kpis}}, backlog AS {{backlog_totals}}
SELECT operator, trips, weight, occupancy_pct, cost_per_kg, redeliveries, deliveries, redelivery_pct,
       if(operator = 'b', 0, (SELECT trips FROM kpis WHERE scope = 'evening')) AS evening_trips,
       if(operator = 'b', 0, (SELECT trips FROM kpis WHERE scope = 'fresh')) AS fresh_trips,
       if(operator = 'b', 0, (SELECT weight FROM {{dedicated_loads}} WHERE period = 'all'))
           AS dedicated_weight,
       (SELECT used_pct FROM {{fleet_utilisation}} WHERE period = 'all') AS used_pct,
       (SELECT deliveries FROM backlog WHERE status = 'planned') AS planned,
       (SELECT deliveries FROM backlog WHERE status = 'pending') AS pending
FROM {{redelivery_rate}} JOIN kpis ON scope = operator
WHERE period = 'all'
