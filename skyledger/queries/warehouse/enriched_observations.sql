SELECT observation_key, snapshot_ts, snapshot_date, icao24, origin_country, mark, manufacturer, model, category,
    callsign, left(callsign, 3) AS prefix, latitude, longitude, altitude, ground_speed,
    CASE on_ground WHEN false THEN 'airborne' WHEN true THEN 'grounded' ELSE 'unknown' END AS status
FROM {{observations}} LEFT JOIN dim_registry USING (icao24)
