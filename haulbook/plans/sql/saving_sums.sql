SELECT $1, count(*) AS manifests, sum(invoices)::BIGINT AS invoices,
       sum(vehicles)::BIGINT AS vehicles, sum(weight)::DOUBLE AS weight,
       sum(dedicated_cost)::DOUBLE AS dedicated_cost, sum(ltl_cost)::DOUBLE AS ltl_cost,
       (sum(ltl_cost) - sum(dedicated_cost))::DOUBLE AS saving
FROM {{by_month_and_all saving_lines}}
GROUP BY $1
