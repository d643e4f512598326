WITH incident AS MATERIALIZED (
    SELECT *, row_number() OVER () AS incident_no, {{company empresa}} AS company,
           documento AS invoice_no, {{code cod_cliente}} AS customer, {{day data_inclusao}} AS day
    FROM occurrences
)
SELECT o.*, (o.day - d.day)::INTEGER AS gap_days, d.carrier_code,
       coalesce(d.plate, '(sem placa)') AS plate
FROM incident o
LEFT JOIN {{departures_where $1}} d
  ON o.company = d.company AND o.invoice_no = d.invoice_no AND o.customer = d.customer
 AND d.day BETWEEN o.day - 7 AND o.day
QUALIFY row_number() OVER (PARTITION BY incident_no ORDER BY d.day DESC) = 1
