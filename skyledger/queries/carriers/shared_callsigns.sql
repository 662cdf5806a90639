SELECT callsign, a.icao24 AS icao24_a, b.icao24 AS icao24_b, count(DISTINCT snapshot_ts) AS snapshots,
    min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM {{observations}} a JOIN {{observations}} b USING (callsign, snapshot_ts)
WHERE a.icao24 < b.icao24 GROUP BY 1, 2, 3
