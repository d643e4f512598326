SELECT upper(v.customer_name) AS customer_name, is_internal AS excluded, count(*) AS invoices,
       sum(weight)::DOUBLE AS weight, sum(goods_value)::DOUBLE AS goods_value
FROM {{dated_invoices}} v
WHERE is_internal
   OR EXISTS (FROM {{listed 'internal_prefix'}} WHERE starts_with(upper(v.customer_name), entry))
GROUP BY ALL
