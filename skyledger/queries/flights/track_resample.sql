WITH steps AS {{located_steps}}, ticks AS (
    SELECT *, unnest(range(t1 // 300 * 300 + 300, t2, 300)) AS tick FROM steps WHERE t2 - t1 <= 900
)
SELECT icao24, to_ts AS tick_ts, lat2 AS latitude, lon2 AS longitude, alt2 AS altitude, false AS interpolated
FROM steps WHERE t2 % 300 = 0
UNION ALL
SELECT icao24, to_timestamp(tick), lat1 + (lat2 - lat1) * part, lon1 + (lon2 - lon1) * part,
    alt1 + (alt2 - alt1) * part, true
FROM (SELECT *, (tick - t1) / (t2 - t1) AS part FROM ticks)
