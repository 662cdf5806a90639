SELECT timezone('UTC', snapshot_ts)::DATE AS snapshot_date,
    floor(4 * if(on_ground, latitude, last_latitude))::INTEGER AS cell_y,
    floor(4 * if(on_ground, longitude, last_longitude))::INTEGER AS cell_x,
    count(*) FILTER (was_grounded) AS takeoffs, count(*) FILTER (on_ground) AS landings,
    count(DISTINCT icao24) AS aircraft
FROM {{track_runs}}
WHERE since <= 900 AND was_grounded <> on_ground AND cell_y IS NOT NULL AND cell_x IS NOT NULL GROUP BY 1, 2, 3
