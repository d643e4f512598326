SELECT company, nff AS invoice_no, customer, day, row_no, carrier_code, plate
FROM {{invoice_rows}}
WHERE company IS NOT NULL AND nff IS NOT NULL AND customer IS NOT NULL AND day IS NOT NULL
  AND carrier_code IS NOT NULL AND $1
QUALIFY row_number() OVER (PARTITION BY company, nff, customer, day ORDER BY row_no) = 1
