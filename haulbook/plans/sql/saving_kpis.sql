SELECT *, coalesce(saving / nullif(weight, 0), 0) AS saving_per_kg,
       coalesce(100 * saving / nullif(ltl_cost, 0), 0) AS reduction_pct
FROM {{saving_sums period}}
