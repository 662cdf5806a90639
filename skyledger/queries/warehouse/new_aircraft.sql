SELECT * FROM {{first_per_key}} ANTI JOIN dim_aircraft USING (icao24)
