WITH times AS (
    SELECT icao24, snapshot_ts, count(*) FILTER (NOT on_ground) > 0 AS flew,
        epoch(snapshot_ts) - epoch(lag(snapshot_ts) OVER (PARTITION BY icao24 ORDER BY snapshot_ts)) AS since
    FROM staged_states WHERE icao24 IS NOT NULL AND snapshot_ts IS NOT NULL GROUP BY 1, 2
)
SELECT icao24, min(snapshot_ts) AS session_start, max(snapshot_ts) AS session_end, count(*) AS snapshots,
    bool_or(flew) AS flew
FROM (SELECT *, sum(if(since <= 1800, 0, 1)) OVER (PARTITION BY icao24 ORDER BY snapshot_ts) AS visit FROM times)
GROUP BY icao24, visit
