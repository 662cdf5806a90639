SELECT (SELECT count(*) FROM dim_aircraft) AS dim_aircraft, (SELECT count(*) FROM fact_observation) AS fact_observation,
    (SELECT count(*) FROM dim_registry) AS dim_registry
