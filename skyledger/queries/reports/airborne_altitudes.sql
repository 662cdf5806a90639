SELECT observation_key, altitude FROM fact_observation WHERE NOT on_ground AND altitude IS NOT NULL
