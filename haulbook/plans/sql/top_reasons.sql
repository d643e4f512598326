SELECT operator, period,
       row_number() OVER (PARTITION BY operator, period
                          ORDER BY redeliveries DESC, reason)::INTEGER AS position,
       reason, redeliveries, share_pct
FROM {{redelivery_by_reason}}
QUALIFY position <= 8
