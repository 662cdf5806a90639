WITH flying AS (
    SELECT *, min(snapshot_ts) OVER (PARTITION BY icao24, run) AS leg_start FROM {{track_runs}} WHERE NOT on_ground
), steps AS (
    SELECT icao24, leg_start, snapshot_ts, t, altitude, lag(snapshot_ts) OVER leg AS from_ts,
        lag(altitude) OVER leg AS from_altitude, t - lag(t) OVER leg AS taken
    FROM flying WHERE altitude IS NOT NULL WINDOW leg AS (PARTITION BY icao24, run ORDER BY t)
), named AS (
    SELECT *, (altitude - from_altitude) / taken AS rate,
        CASE WHEN rate > 1 THEN 'climb' WHEN rate < -1 THEN 'descent' ELSE 'level' END AS phase
    FROM steps WHERE taken IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY t)
        - row_number() OVER (PARTITION BY icao24, phase ORDER BY t) AS stretch
    FROM named
)
SELECT icao24, leg_start, phase, min(from_ts) AS phase_start, max(snapshot_ts) AS phase_end,
    sum(taken)::BIGINT AS seconds, arg_min(from_altitude, t) AS start_altitude, arg_max(altitude, t) AS end_altitude
FROM numbered GROUP BY icao24, leg_start, phase, stretch
