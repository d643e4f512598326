SELECT kind, entry, count(*) AS row_count, (SELECT count(*) FROM invoices) AS total_rows
FROM (SELECT unnest(['customer', 'invoice', 'plate']) AS kind,
             unnest([customer::VARCHAR, company || '/' || nff, nullif(plate, '(sem placa)')]) AS entry
      FROM {{invoice_rows}})
WHERE entry IS NOT NULL
GROUP BY kind, entry
HAVING 200 * count(*) >= (SELECT count(*) FROM invoices)
