SELECT * EXCLUDE (carrier_label, region) FROM {{national_volume_job}}
