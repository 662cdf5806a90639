SELECT source_file, max(snapshot_ts) AS snapshot_ts, count(*) AS row_count, 15 AS column_count,
    count(DISTINCT icao24) AS aircraft, count(*) FILTER (on_ground) AS grounded,
    count(*) FILTER (NOT on_ground) AS airborne, count(*) FILTER (on_ground IS NULL) AS no_status
FROM (SELECT DISTINCT * FROM staged_states) GROUP BY source_file
