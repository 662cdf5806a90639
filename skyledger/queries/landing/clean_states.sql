SELECT * EXCLUDE (time, source_file, line_no)
    REPLACE (lower(icao24) AS icao24, nullif(regexp_replace(callsign, {{outer_space}}, '', 'g'), '') AS callsign),
    to_timestamp(time) AS snapshot_ts, source_file, line_no
FROM {{drop_unused_fields}}
