WITH judged AS (
    SELECT *, coalesce(carrier_code IN {{listed_codes 'carrier_a', 'carrier_b'}}, false) AS monitored,
           day IS NOT NULL AND customer IS NOT NULL AS countable
    FROM {{charged_incidents}} LEFT JOIN {{carrier_lookup}} USING (carrier_code)
)
SELECT operator, count(incident_no) AS selected,
       count(incident_no) FILTER (gap_days IS NULL) AS no_departure,
       count(carrier_code) FILTER (gap_days IS NULL) AS filled,
       count(incident_no) FILTER (carrier_code IS NULL) AS no_carrier,
       count(carrier_code) FILTER (carrier_name IS NULL) AS unknown_carrier,
       count(*) FILTER (NOT monitored) AS unmonitored,
       count(*) FILTER (monitored AND NOT countable) AS uncountable,
       count(*) FILTER (monitored AND countable) AS kept
FROM (SELECT unnest(['a', 'b']) AS operator) LEFT JOIN judged USING (operator)
GROUP BY operator
