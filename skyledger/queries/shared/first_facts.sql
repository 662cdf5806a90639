-- The first fact loaded for each aircraft and time.
SELECT * FROM fact_observation
QUALIFY row_number() OVER (PARTITION BY aircraft_key, snapshot_ts ORDER BY observation_key) = 1
