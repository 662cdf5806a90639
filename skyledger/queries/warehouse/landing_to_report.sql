WITH accepted AS (
    SELECT icao24, on_ground,
        first_value(nullif(origin_country, '')) OVER (PARTITION BY icao24 ORDER BY source_file, line_no) AS country
    FROM {{clean_states}} WHERE icao24 <> '' AND {{text_fits}}
)
SELECT country AS origin_country, count(DISTINCT icao24) AS aircraft, count(*) AS observations,
    count(*) FILTER (NOT on_ground) AS airborne, {{airborne_share}} AS utilization_pct
FROM accepted GROUP BY country HAVING count(*) >= 5
