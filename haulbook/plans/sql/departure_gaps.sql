WITH incident AS (
    SELECT operator, company, invoice_no, customer, day, {{code transp}} AS typed_carrier,
           incident_no
    FROM {{charged_incidents}}
), matched AS (
    SELECT operator, (o.day - d.day)::INTEGER AS gap_days, typed_carrier, d.carrier_code
    FROM incident o
    LEFT JOIN {{departures_where true}} d
      ON o.company = d.company AND o.invoice_no = d.invoice_no AND o.customer = d.customer
     AND o.day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_no ORDER BY gap_days < 0, abs(gap_days)) = 1
)
SELECT operator, gap_days, count(*) AS occurrences,
       count(*) FILTER (typed_carrier != carrier_code) AS typed_otherwise,
       coalesce(gap_days BETWEEN 0 AND 7, false) AS in_window,
       CASE WHEN gap_days >= 0
            THEN 100 * sum(count(*) FILTER (gap_days >= 0)) OVER (PARTITION BY operator ORDER BY gap_days)
                 / sum(count(*)) OVER (PARTITION BY operator) END AS covered_pct
FROM matched
GROUP BY operator, gap_days
