SELECT observation_key, altitude, band
FROM fact_observation LEFT JOIN {{band_edges}} ON altitude > low AND altitude <= high
