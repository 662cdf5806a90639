SELECT icao24, callsign, address AS expected_icao24, address = icao24 AS agrees,
    address IN (SELECT icao24 FROM dim_aircraft) AS owner_known, count(*) AS observations
FROM {{observations}} JOIN {{all_marks}} ON callsign = 'C' || bare_mark
GROUP BY icao24, callsign, address
