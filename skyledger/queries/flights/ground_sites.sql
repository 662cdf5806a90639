WITH RECURSIVE standing AS (
    SELECT *, floor(64 * latitude)::INTEGER AS y, floor(64 * longitude)::INTEGER AS x
    FROM fact_observation WHERE on_ground AND latitude IS NOT NULL AND longitude IS NOT NULL
), dense AS (
    SELECT y, x FROM standing GROUP BY y, x HAVING count(*) >= 3
), reached AS (
    SELECT y, x, [y, x] AS origin FROM dense
    UNION
    SELECT d.y, d.x, r.origin
    FROM reached r JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT site[1] AS site_y, site[2] AS site_x, count(DISTINCT (y, x)) AS cells, count(*) AS observations,
    count(DISTINCT aircraft_key) AS aircraft, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM standing JOIN (SELECT y, x, min(origin) AS site FROM reached GROUP BY y, x) USING (y, x) GROUP BY site
