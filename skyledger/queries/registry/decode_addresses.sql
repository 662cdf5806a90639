SELECT icao24, bare_mark AS mark, icao24 IN (SELECT icao24 FROM dim_aircraft) AS in_warehouse
FROM (SELECT icao24 FROM dim_aircraft UNION SELECT icao24 FROM staged_states WHERE icao24 IS NOT NULL)
LEFT JOIN {{all_marks}} ON address = {{typed_address}}
