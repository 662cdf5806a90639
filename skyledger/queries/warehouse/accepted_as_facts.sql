-- The rows of "accepted" as facts, each with the country that its aircraft has or gets in the dimension.
SELECT icao24,
    if(aircraft_key IS NULL, first_value(s.origin_country) OVER arrival, a.origin_country) AS origin_country,
    snapshot_ts, callsign, latitude, longitude, baro_altitude AS altitude, ground_speed, on_ground, source_file, line_no
FROM accepted s LEFT JOIN dim_aircraft a USING (icao24)
WINDOW arrival AS (PARTITION BY icao24 ORDER BY source_file, line_no)
