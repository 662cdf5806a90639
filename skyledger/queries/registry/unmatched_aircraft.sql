SELECT icao24,
    CASE
        WHEN NOT regexp_full_match(icao24, 'c[0-3][0-9a-f]{4}') OR icao24 = 'c00000' THEN 'outside_block'
        WHEN icao24 <= 'c08950' THEN 'not_registered'
        ELSE 'no_mark'
    END AS reason,
    count(observation_key) AS observations, max(snapshot_ts) AS last_seen
FROM dim_aircraft LEFT JOIN fact_observation USING (aircraft_key)
WHERE origin_country = 'Canada' AND icao24 NOT IN (SELECT icao24 FROM dim_registry)
GROUP BY aircraft_key, icao24
