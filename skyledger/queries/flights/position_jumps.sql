SELECT icao24, from_ts, to_ts, {{great_circle_m}} AS distance_m, distance_m / (t2 - t1) AS implied_speed
FROM {{located_steps}} WHERE implied_speed > 400
