WITH line AS (
    FROM {{saving_lines}}
), header AS (
    SELECT strftime(min(day), '%d/%m/%Y') || ' a ' || strftime(max(day), '%d/%m/%Y') AS span,
           list_sort(list(DISTINCT vehicle)) AS vehicle_types
    FROM line
)
SELECT month_key, label, months.saving, count(*) AS lines, sum(line.invoices)::BIGINT AS invoices,
       sum(line.vehicles)::BIGINT AS vehicles, sum(line.weight)::DOUBLE AS weight,
       sum(goods_value)::DOUBLE AS goods_value, sum(line.dedicated_cost)::DOUBLE AS dedicated_cost,
       sum(line.ltl_cost)::DOUBLE AS ltl_cost, span, vehicle_types
FROM line JOIN {{freight_saving_job}} months ON months.period = month_key, header
GROUP BY ALL
