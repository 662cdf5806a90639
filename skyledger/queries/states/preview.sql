SELECT icao24, callsign, origin_country, baro_altitude, on_ground
FROM staged_states ORDER BY source_file, line_no LIMIT 10
