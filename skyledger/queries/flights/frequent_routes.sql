WITH points AS (
    SELECT *, if(latitude + longitude IS NULL, NULL, [floor(2 * latitude), floor(2 * longitude)]::INTEGER[]) AS cell
    FROM {{track_runs}} WHERE NOT on_ground
), flown AS (
    SELECT icao24, arg_min(cell, t) AS a, arg_max(cell, t) AS b, max(t) - min(t) AS seconds
    FROM points GROUP BY icao24, run
)
SELECT a[1] AS from_y, a[2] AS from_x, b[1] AS to_y, b[2] AS to_x, count(*) AS legs, count(DISTINCT icao24) AS aircraft,
    avg(seconds) AS mean_seconds, rank() OVER (ORDER BY count(*) DESC) AS route_rank
FROM flown WHERE a <> b GROUP BY a, b
