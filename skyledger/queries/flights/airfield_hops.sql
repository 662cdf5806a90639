-- Each move of an aircraft from one grounded map cell to another within six hours.
SELECT [floor(4 * latitude), floor(4 * longitude)]::INTEGER[] AS target, lag(target) OVER w AS source,
    (epoch(snapshot_ts) - epoch(lag(snapshot_ts) OVER w))::BIGINT AS seconds
FROM {{first_facts}} WHERE on_ground AND latitude IS NOT NULL AND longitude IS NOT NULL
WINDOW w AS (PARTITION BY aircraft_key ORDER BY snapshot_ts) QUALIFY source <> target AND seconds <= 21600
