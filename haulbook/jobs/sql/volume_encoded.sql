WITH coded AS MATERIALIZED {{volume_dictionaries}}
SELECT (SELECT entry_code FROM coded WHERE dimension = 'day' AND entry = day::VARCHAR) AS day_code,
       (SELECT entry_code FROM coded WHERE dimension = 'company' AND entry = company) AS company_code,
       carrier_id, location_id,
       (SELECT entry_code FROM coded WHERE dimension = 'customer_key' AND entry = customer_key)
           AS customer_code,
       (SELECT entry_code FROM coded WHERE dimension = 'customer_name' AND entry = customer_name)
           AS name_code,
       (SELECT entry_code FROM coded WHERE dimension = 'uf' AND entry = uf) AS uf_code,
       (SELECT entry_code FROM coded WHERE dimension = 'city' AND entry = city) AS city_code,
       (SELECT entry_code FROM coded WHERE dimension = 'region' AND entry = region) AS region_code,
       invoices, weight, goods_value
FROM {{national_volume_job}}
JOIN {{volume_carriers}} USING (carrier_key, carrier_name)
JOIN {{volume_locations}} USING (customer_key, customer_name, uf, city, region)
