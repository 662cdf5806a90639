SELECT icao24, snapshot_ts AS event_ts, if(on_ground, 'landing', 'takeoff') AS movement, previous_ts, callsign,
    latitude, longitude
FROM {{arriving_steps}} WHERE since <= 900 AND on_ground <> was_grounded
