WITH points AS (
    SELECT icao24, snapshot_ts, left(callsign, 3) AS prefix,
        row_number() OVER (PARTITION BY icao24 ORDER BY snapshot_ts)
            - row_number() OVER (PARTITION BY icao24, prefix ORDER BY snapshot_ts) AS island
    FROM {{track_points}} WHERE regexp_matches(callsign, '^[A-Z]{3}[0-9]')
)
SELECT icao24, row_number() OVER spells AS spell_no, prefix, lag(prefix) OVER spells AS previous_prefix,
    min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS points
FROM points GROUP BY icao24, prefix, island WINDOW spells AS (PARTITION BY icao24 ORDER BY min(snapshot_ts))
