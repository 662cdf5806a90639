SELECT 'aircraft_key_unique' AS rule, count(*) - count(DISTINCT [aircraft_key]) AS violations FROM dim_aircraft
UNION ALL SELECT 'aircraft_address_unique', count(*) - count(DISTINCT [icao24]) FROM dim_aircraft
UNION ALL SELECT 'observation_key_unique', count(*) - count(DISTINCT [observation_key]) FROM fact_observation
UNION ALL SELECT 'registry_address_unique', count(*) - count(DISTINCT [icao24]) FROM dim_registry
UNION ALL SELECT 'fact_grain', count(*) - count(DISTINCT (aircraft_key, snapshot_ts)) FROM fact_observation
UNION ALL SELECT 'fact_not_null', count(*) FROM fact_observation WHERE aircraft_key IS NULL OR snapshot_ts IS NULL
UNION ALL SELECT 'fact_foreign_key', count(*) FROM fact_observation ANTI JOIN dim_aircraft USING (aircraft_key)
UNION ALL SELECT 'aircraft_without_facts', count(*) FROM dim_aircraft ANTI JOIN fact_observation USING (aircraft_key)
UNION ALL SELECT 'staged_address_null', count(*) FROM staged_states WHERE icao24 IS NULL
UNION ALL SELECT 'staged_time_null', count(*) FROM staged_states WHERE snapshot_ts IS NULL
UNION ALL SELECT 'staged_too_long', count(*) FROM staged_states
    WHERE length(icao24) > 10 OR length(callsign) > 20 OR length(origin_country) > 100
UNION ALL SELECT 'staged_address_format', count(*) FROM staged_states WHERE NOT regexp_full_match(icao24, '[0-9a-f]{6}')
