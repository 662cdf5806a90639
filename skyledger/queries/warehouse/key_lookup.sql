SELECT s.*, aircraft_key FROM {{accepted_states}} s JOIN dim_aircraft USING (icao24)
