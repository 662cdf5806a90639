WITH speeds AS (
    SELECT aircraft_key, {{mean_of_millionths}} AS avg_speed
    FROM (SELECT *, (ground_speed * 1e6)::BIGINT AS millionths FROM fact_observation) GROUP BY aircraft_key
)
SELECT aircraft_key, count(*) AS observations, count(*) FILTER (NOT on_ground) AS airborne,
    {{mean_of_millionths}} AS avg_altitude, avg_speed, {{airborne_share}} AS utilization_pct
FROM (SELECT *, (altitude * 1e6)::BIGINT AS millionths FROM fact_observation) JOIN speeds USING (aircraft_key)
GROUP BY aircraft_key, avg_speed
