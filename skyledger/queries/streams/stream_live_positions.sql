WITH aged AS (
    SELECT *, min(snapshot_ts) OVER (PARTITION BY icao24) AS first_seen,
        row_number() OVER (PARTITION BY icao24 ORDER BY snapshot_ts DESC, source_file DESC, line_no DESC) AS age
    FROM staged_states WHERE icao24 IS NOT NULL AND snapshot_ts IS NOT NULL
), fixes AS (
    SELECT * FROM aged WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY icao24)
)
SELECT icao24, s.first_seen, s.snapshot_ts AS last_seen, s.callsign, s.on_ground, f.snapshot_ts AS position_ts,
    f.latitude, f.longitude, f.baro_altitude
FROM aged s LEFT JOIN fixes f USING (icao24) WHERE s.age = 1
