SELECT to_timestamp(floor(epoch(snapshot_ts) / 3600) * 3600) AS window_start, origin_country, count(*) AS observations,
    count(*) FILTER (NOT on_ground) AS airborne, count(*) FILTER (on_ground) AS grounded,
    {{airborne_share}} AS utilization_pct
FROM staged_states WHERE snapshot_ts IS NOT NULL GROUP BY 1, 2
