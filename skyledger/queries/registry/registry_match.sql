SELECT * FROM dim_aircraft JOIN dim_registry USING (icao24)
