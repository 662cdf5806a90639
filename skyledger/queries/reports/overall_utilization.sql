SELECT count(DISTINCT snapshot_ts) AS snapshots, count(*) AS observations, count(*) FILTER (NOT on_ground) AS airborne,
    {{airborne_share}} AS utilization_pct
FROM fact_observation
