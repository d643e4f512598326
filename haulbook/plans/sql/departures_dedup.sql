SELECT * FROM {{departures_where true}}
