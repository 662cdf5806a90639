SELECT category, band_order, band, count(*) FILTER (altitude > low AND altitude <= high) AS observations,
    count(DISTINCT aircraft_key) FILTER (altitude > low AND altitude <= high) AS aircraft
FROM {{observations}} LEFT JOIN dim_registry USING (icao24), {{band_edges}}
WHERE NOT on_ground AND altitude > 0 AND altitude <= 20000 GROUP BY 1, 2, 3
