SELECT observation_key, callsign, left(callsign, 3) AS prefix FROM fact_observation
