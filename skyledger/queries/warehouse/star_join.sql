SELECT aircraft_key, * EXCLUDE (aircraft_key, snapshot_date) FROM {{observations}}
