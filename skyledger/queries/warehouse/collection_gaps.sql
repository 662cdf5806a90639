WITH polls AS (
    SELECT snapshot_ts, list(DISTINCT aircraft_key) AS seen FROM fact_observation GROUP BY snapshot_ts
)
SELECT lag(snapshot_ts) OVER w AS gap_start, snapshot_ts AS gap_end,
    (epoch(gap_end) - epoch(gap_start))::BIGINT AS gap_seconds, len(lag(seen) OVER w) AS aircraft_before,
    len(seen) AS aircraft_after, len(list_intersect(seen, lag(seen) OVER w)) AS aircraft_both
FROM polls WINDOW w AS (ORDER BY snapshot_ts) QUALIFY gap_seconds > 600
