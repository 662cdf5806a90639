SELECT cells_per_degree, floor(cells_per_degree * latitude)::INTEGER AS cell_y,
    floor(cells_per_degree * longitude)::INTEGER AS cell_x, count(*) AS observations,
    count(*) FILTER (NOT on_ground) AS airborne, count(DISTINCT aircraft_key) AS aircraft,
    max(altitude) FILTER (NOT on_ground) AS max_altitude
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM fact_observation)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
