SELECT observation_key, if(NOT on_ground, 1, 0) AS airborne, if(on_ground, 1, 0) AS grounded FROM fact_observation
