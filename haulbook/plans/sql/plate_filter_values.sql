SELECT operator, period, carrier,
       row_number() OVER (PARTITION BY operator, period
                          ORDER BY carrier COLLATE pt, carrier)::INTEGER AS position,
       list(reason ORDER BY reason COLLATE pt, encode(reason)) AS reasons
FROM (SELECT DISTINCT operator, period, carrier, reason
      FROM {{by_view redelivery_rows}} WHERE reason IS NOT NULL)
GROUP BY operator, period, carrier
