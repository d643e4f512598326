SELECT company, invoice_no, customer, day, gap_days, carrier_code, plate
FROM {{occurrences_matched_where true}}
