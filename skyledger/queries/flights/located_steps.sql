-- Each track point that has a position, with the one before it.
SELECT icao24, lag(snapshot_ts) OVER w AS from_ts, snapshot_ts AS to_ts,
    epoch(from_ts)::BIGINT AS t1, epoch(to_ts)::BIGINT AS t2,
    lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1, lag(altitude) OVER w AS alt1,
    latitude AS lat2, longitude AS lon2, altitude AS alt2
FROM {{track_points}} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_ts)
