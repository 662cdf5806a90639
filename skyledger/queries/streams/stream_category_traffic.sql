SELECT to_timestamp((floor(epoch(snapshot_ts) / 900) - back) * 900) AS window_start, category, count(*) AS observations,
    count(*) FILTER (NOT on_ground) AS airborne, max(baro_altitude) AS max_altitude
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM staged_states) LEFT JOIN dim_registry USING (icao24)
WHERE snapshot_ts IS NOT NULL GROUP BY 1, 2
