WITH extracts AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS n FROM registry_lines GROUP BY extract_date
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY icao24, manufacturer, model, category ORDER BY n) AS island
    FROM {{extract_entries}} JOIN extracts USING (extract_date)
), versions AS (
    SELECT icao24, manufacturer, model, category, min(extract_date) AS valid_from, max(n) + 1 AS n
    FROM islands GROUP BY icao24, manufacturer, model, category, island
)
SELECT icao24, valid_from, extract_date AS valid_to, extract_date IS NULL AS is_current, manufacturer, model, category
FROM versions LEFT JOIN extracts USING (n)
