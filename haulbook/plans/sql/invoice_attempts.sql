WITH traced AS (
    SELECT company, invoice_no, customer, count(*) AS attempts, list(day ORDER BY day) AS days,
           list(carrier_code ORDER BY day) AS carriers
    FROM {{departures_dedup}}
    GROUP BY company, invoice_no, customer
)
SELECT company, invoice_no, customer, attempts, days[1] AS first_day, days[-1] AS last_day,
       carriers[1] AS first_carrier, carriers[-1] AS last_carrier,
       len([n FOR n IN range(1, attempts) IF carriers[n] != carriers[n + 1]]) AS carrier_changes,
       list_max([days[n + 1] - days[n] FOR n IN range(1, attempts)])::INTEGER AS longest_gap_days
FROM traced
WHERE attempts > 1
