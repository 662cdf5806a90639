SELECT snapshot_ts, count(*) AS observations, count(*) FILTER (NOT on_ground) AS airborne,
    count(*) FILTER (on_ground) AS grounded, {{mean_of_millionths}} AS avg_speed
FROM (SELECT *, (ground_speed * 1e6)::BIGINT AS millionths FROM fact_observation)
GROUP BY snapshot_ts ORDER BY snapshot_ts
