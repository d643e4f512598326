SELECT * REPLACE (weight::DOUBLE AS weight) FROM {{redelivery_rows}}
