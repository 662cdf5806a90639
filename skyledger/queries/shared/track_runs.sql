-- Track points with their neighbours and the number of their run of equal status.
WITH linked AS (
    SELECT *, epoch(snapshot_ts)::BIGINT AS t,
        t - lag(t) OVER track AS since, lead(t) OVER track - t AS until,
        lag(on_ground) OVER track AS was_grounded, lead(on_ground) OVER track AS next_grounded,
        lag(callsign) OVER track AS last_callsign,
        lag(latitude) OVER track AS last_latitude, lag(longitude) OVER track AS last_longitude
    FROM {{track_points}}
    WINDOW track AS (PARTITION BY icao24 ORDER BY snapshot_ts)
)
SELECT *,
    sum(if(since <= 900 AND was_grounded = on_ground, 0, 1)) OVER (PARTITION BY icao24 ORDER BY t) AS run
FROM linked
