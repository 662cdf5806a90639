WITH points AS {{track_runs}}, hops AS (
    SELECT icao24, run, latitude AS lat1, longitude AS lon1, lag(latitude) OVER w AS lat2, lag(longitude) OVER w AS lon2
    FROM points WHERE latitude IS NOT NULL AND longitude IS NOT NULL WINDOW w AS (PARTITION BY icao24, run ORDER BY t)
), lengths AS (SELECT icao24, run, sum({{great_circle_m}}) AS metres FROM hops GROUP BY 1, 2)
SELECT icao24, row_number() OVER (PARTITION BY icao24 ORDER BY run) AS leg_no, min(snapshot_ts) AS leg_start,
    max(snapshot_ts) AS leg_end, count(*) AS points, arg_min(callsign, t) AS callsign, max(altitude) AS max_altitude,
    coalesce(metres, 0) AS distance_m
FROM points LEFT JOIN lengths USING (icao24, run) WHERE NOT on_ground GROUP BY icao24, run, metres
