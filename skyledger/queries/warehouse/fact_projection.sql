SELECT aircraft_key, snapshot_ts, callsign, latitude, longitude, baro_altitude AS altitude, ground_speed, on_ground,
    source_file, line_no
FROM {{key_lookup}}
