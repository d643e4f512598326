SELECT day, carrier, vehicle, offered::BIGINT AS offered, used::BIGINT AS used
FROM {{fleet_rows}}
