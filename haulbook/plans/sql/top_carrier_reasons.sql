SELECT operator, period,
       row_number() OVER (PARTITION BY operator, period
                          ORDER BY redeliveries DESC, carrier, reason)::INTEGER AS position,
       carrier, reason, redeliveries
FROM {{redelivery_by_carrier_reason}}
QUALIFY position <= 50
