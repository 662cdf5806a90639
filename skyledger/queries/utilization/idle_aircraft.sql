WITH seen AS (
    SELECT icao24, mark, manufacturer, model, max(snapshot_ts) AS last_seen,
        max(snapshot_ts) FILTER (NOT on_ground) AS last_airborne,
        (SELECT epoch(max(snapshot_ts)) FROM fact_observation)
            - epoch(coalesce(last_airborne, min(snapshot_ts))) AS idle
    FROM {{observations}} JOIN dim_registry USING (icao24) GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (idle), floor(idle / 86400)::INTEGER AS idle_days
FROM seen WHERE last_airborne IS NULL OR idle >= 336 * 3600
