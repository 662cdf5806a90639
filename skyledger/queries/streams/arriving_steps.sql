-- Each point of the staged tracks, with the time and flag of the one before it.
SELECT *, lag(snapshot_ts) OVER w AS previous_ts, lag(on_ground) OVER w AS was_grounded,
    epoch(snapshot_ts) - epoch(previous_ts) AS since
FROM {{stream_dedup_states}} WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_ts)
