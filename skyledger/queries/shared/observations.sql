-- Facts with their aircraft and UTC day.
SELECT *, timezone('UTC', snapshot_ts)::DATE AS snapshot_date
FROM fact_observation JOIN dim_aircraft USING (aircraft_key)
