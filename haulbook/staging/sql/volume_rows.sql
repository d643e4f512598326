SELECT * FROM {{dated_invoices}} WHERE NOT is_internal
