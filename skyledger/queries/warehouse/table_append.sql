SELECT * FROM fact_observation
