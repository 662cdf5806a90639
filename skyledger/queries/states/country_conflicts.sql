SELECT icao24, s.origin_country AS reported_country, a.origin_country AS recorded_country, count(*) AS reports,
    sum(count(*)) OVER (PARTITION BY icao24)::BIGINT AS all_reports,
    min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM (SELECT DISTINCT * FROM staged_states) s JOIN dim_aircraft a USING (icao24)
WHERE s.origin_country IS NOT NULL
GROUP BY 1, 2, 3 QUALIFY reported_country IS DISTINCT FROM recorded_country
