SELECT day, strftime(day, '%Y-%m') AS month_key, strftime(day, '%d/%m/%Y') AS day_text, manifest,
       vehicle, city, trunc(invoices)::BIGINT AS invoices, trunc(vehicles)::BIGINT AS vehicles,
       round(weight, 3) AS weight, round(goods_value, 2) AS goods_value,
       round(dedicated_cost, 2) AS dedicated_cost, round(ltl_cost, 2) AS ltl_cost
FROM {{manifest_rows}}
