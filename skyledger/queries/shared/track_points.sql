SELECT * FROM {{first_facts}} JOIN dim_aircraft USING (aircraft_key)
