WITH polls AS (
    SELECT *, row_number() OVER (ORDER BY snapshot_ts) AS ordinal
    FROM {{snapshot_evolution}} JOIN {{time_labels}} USING (snapshot_ts)
), totals AS {{overall_utilization}}
SELECT 'airborne' AS series, ordinal, label, airborne::DOUBLE AS value FROM polls
UNION ALL SELECT 'grounded', ordinal, label, grounded FROM polls
UNION ALL SELECT 'kpi', 1, 'aircraft', count(*) FROM dim_aircraft
UNION ALL SELECT 'kpi', 2, 'observations', observations FROM totals
UNION ALL SELECT 'kpi', 3, 'utilization_pct', utilization_pct FROM totals
UNION ALL SELECT 'kpi', 4, 'snapshots', snapshots FROM totals
UNION ALL SELECT 'countries', ordinal, origin_country, observations FROM {{top_countries}}
UNION ALL SELECT 'carriers', ordinal, name, observations FROM {{top_carriers}}
UNION ALL SELECT 'altitudes', band_order, band, observations FROM {{altitude_histogram}}
