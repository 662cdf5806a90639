SELECT icao24,
    CASE WHEN o.icao24 IS NULL THEN 'insert' WHEN n.icao24 IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.mark AS old_mark, o.manufacturer AS old_manufacturer, o.model AS old_model, o.category AS old_category,
    n.mark AS new_mark, n.manufacturer AS new_manufacturer, n.model AS new_model, n.category AS new_category
FROM dim_registry o FULL JOIN {{build_registry}} n USING (icao24)
WHERE [o.icao24, o.mark, o.manufacturer, o.model, o.category]
    IS DISTINCT FROM [n.icao24, n.mark, n.manufacturer, n.model, n.category]
