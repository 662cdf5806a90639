WITH dated AS (
    SELECT * FROM {{observations}}
    ASOF JOIN (SELECT DISTINCT extract_date FROM registry_lines) ON snapshot_date >= extract_date
)
SELECT extract_date, category, manufacturer, count(DISTINCT aircraft_key) AS aircraft, count(*) AS observations,
    count(*) FILTER (NOT on_ground) AS airborne, {{airborne_share}} AS utilization_pct
FROM dated JOIN {{extract_entries}} USING (extract_date, icao24) GROUP BY 1, 2, 3
