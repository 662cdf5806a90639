SELECT CASE grouping(category, manufacturer, model)
        WHEN 0 THEN 'model' WHEN 1 THEN 'manufacturer' WHEN 3 THEN 'category' ELSE 'total'
    END AS group_level,
    category, manufacturer, model, count(DISTINCT aircraft_key) AS aircraft, count(*) AS observations,
    count(*) FILTER (NOT on_ground) AS airborne, {{airborne_share}} AS utilization_pct
FROM {{observations}} JOIN dim_registry USING (icao24)
GROUP BY ROLLUP (category, manufacturer, model) HAVING count(*) > 0
