SELECT icao24, min(snapshot_ts) AS stop_start, max(snapshot_ts) AS stop_end, max(t) - min(t) AS seconds,
    count(*) AS points, arg_min(latitude, t) FILTER (longitude IS NOT NULL) AS latitude,
    arg_min(longitude, t) FILTER (latitude IS NOT NULL) AS longitude,
    count(*) FILTER (NOT was_grounded AND since <= 900) > 0 AS landing_seen,
    count(*) FILTER (NOT next_grounded AND until <= 900) > 0 AS takeoff_seen
FROM {{track_runs}} WHERE on_ground GROUP BY icao24, run
