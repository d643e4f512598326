WITH months AS (
    SELECT strftime(day, '%Y-%m') AS month_key, min(day) AS first_day, max(day) AS last_day,
           count(*) AS manifests, trunc(sum(vehicles)) AS vehicles, round(sum(weight), 1) AS weight,
           round(sum(dedicated_cost), 2) AS dedicated_cost, round(sum(ltl_cost), 2) AS ltl_cost,
           round(sum(ltl_cost - dedicated_cost), 2) AS saving
    FROM {{manifest_rows}}
    GROUP BY month_key
)
SELECT period,
       if(period = 'all', 'Período completo',
          string_split('jan fev mar abr mai jun jul ago set out nov dez', ' ')[month(min(first_day))]
              || strftime(min(first_day), '/%y')) AS label,
       min(first_day) AS first_day, max(last_day) AS last_day, sum(manifests)::BIGINT AS manifests,
       sum(vehicles)::BIGINT AS vehicles, sum(weight)::DOUBLE AS weight,
       sum(dedicated_cost)::DOUBLE AS dedicated_cost, sum(ltl_cost)::DOUBLE AS ltl_cost,
       sum(saving)::DOUBLE AS saving
FROM (SELECT *, unnest([month_key, 'all']) AS period FROM months)
GROUP BY period
