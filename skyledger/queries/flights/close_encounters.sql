WITH flying AS (
    SELECT snapshot_ts, icao24, latitude, longitude, altitude FROM {{track_points}} WHERE NOT on_ground
)
SELECT snapshot_ts, icao24_a, icao24_b, {{great_circle_m}} AS distance_m, abs(alt1 - alt2) AS vertical_m
FROM flying a(snapshot_ts, icao24_a, lat1, lon1, alt1)
JOIN flying b(snapshot_ts, icao24_b, lat2, lon2, alt2) USING (snapshot_ts)
WHERE icao24_a < icao24_b AND distance_m <= 9260 AND vertical_m < 300
