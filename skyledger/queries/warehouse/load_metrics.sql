WITH accepted AS (
    SELECT source_file, line_no,
        row_number() OVER (PARTITION BY icao24, snapshot_ts ORDER BY source_file, line_no) > 1
            OR EXISTS (SELECT 1 FROM {{observations}} o WHERE o.icao24 = s.icao24 AND o.snapshot_ts = s.snapshot_ts)
            AS is_replay,
        row_number() OVER (PARTITION BY icao24 ORDER BY source_file, line_no) = 1
            AND icao24 NOT IN (SELECT icao24 FROM dim_aircraft) AS is_new
    FROM (SELECT DISTINCT * FROM {{accepted_states}}) s
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (is_replay IS NULL) AS rejected,
    count(*) FILTER (is_replay) AS replayed, count(*) FILTER (NOT is_replay) AS inserted,
    count(*) FILTER (is_new) AS new_aircraft
FROM (SELECT DISTINCT source_file, line_no FROM staged_states) LEFT JOIN accepted USING (source_file, line_no)
GROUP BY source_file
