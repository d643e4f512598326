SELECT DISTINCT company, invoice_no, customer, day, day - gap_days AS departure_day, carrier_code, plate
FROM {{asof_departure}}
WHERE gap_days IS NOT NULL
