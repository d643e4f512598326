SELECT period, false AS is_total, * EXCLUDE (period, invoices),
       CASE WHEN max(abs(saving)) OVER same_period = 0 THEN 0
            ELSE greatest(2, 100 * abs(saving) / max(abs(saving)) OVER same_period) END AS relative_pct
FROM {{saving_sums period, vehicle}}
WINDOW same_period AS (PARTITION BY period)
UNION ALL
SELECT period, true, 'TT', * EXCLUDE (period, invoices), NULL
FROM {{saving_sums period}}
