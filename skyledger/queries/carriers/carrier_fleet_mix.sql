WITH types AS (
    SELECT prefix, {{carrier_name}} AS carrier, manufacturer, model, count(DISTINCT aircraft_key) AS aircraft,
        count(*) AS observations, sum(count(*)) OVER (PARTITION BY prefix) AS total
    FROM {{domestic_observations}} JOIN dim_registry USING (icao24) GROUP BY prefix, manufacturer, model
)
SELECT * EXCLUDE (total), ((2000 * observations + total) // (2 * total) / 10)::DECIMAL(5, 1) AS share_pct FROM types
