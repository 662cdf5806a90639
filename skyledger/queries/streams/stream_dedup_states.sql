SELECT * FROM staged_states WHERE icao24 IS NOT NULL AND snapshot_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_ts ORDER BY source_file, line_no) = 1
