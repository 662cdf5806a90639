WITH counted AS (
    SELECT icao24, snapshot_ts, on_ground, false AS added FROM {{track_points}}
    UNION ALL
    SELECT icao24, snapshot_ts, on_ground, true
    FROM {{stream_dedup_states}} ANTI JOIN {{observations}} USING (icao24, snapshot_ts)
)
SELECT icao24, timezone('UTC', snapshot_ts)::DATE AS snapshot_date, count(*) AS observations,
    count(*) FILTER (NOT on_ground) AS airborne, count(*) FILTER (on_ground) AS grounded,
    CASE WHEN bool_and(added) THEN 'inserted' WHEN bool_or(added) THEN 'updated' ELSE 'unchanged' END AS change_type
FROM counted GROUP BY 1, 2
