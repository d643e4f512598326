SELECT row_number() OVER (ORDER BY carrier_name, carrier_key) - 1 AS carrier_id, *,
       CASE WHEN count(*) OVER (PARTITION BY carrier_name) = 1 THEN carrier_name
            ELSE carrier_name || ' (' || carrier_key || ')' END AS carrier_label
FROM (SELECT DISTINCT carrier_key, carrier_name FROM {{volume_rows}})
