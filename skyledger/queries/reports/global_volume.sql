SELECT (SELECT count(*) FROM dim_aircraft) AS aircraft, count(*) AS observations,
    count(DISTINCT snapshot_ts) AS snapshots
FROM fact_observation
