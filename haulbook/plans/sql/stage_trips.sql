SELECT * REPLACE (weight::DOUBLE AS weight, capacity::DOUBLE AS capacity,
                  freight::DOUBLE AS freight, stops::DOUBLE AS stops)
FROM {{trip_rows}}
