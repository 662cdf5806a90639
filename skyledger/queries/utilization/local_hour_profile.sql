SELECT weekday::INTEGER AS weekday, local_hour::INTEGER AS local_hour, count(DISTINCT snapshot_ts) AS snapshots,
    count(snapshot_ts) AS observations, count(*) FILTER (NOT on_ground) AS airborne,
    {{airborne_share}} AS utilization_pct
FROM (SELECT range // 24 + 1 AS weekday, range % 24 AS local_hour FROM range(168))
LEFT JOIN (SELECT *, timezone('America/Toronto', snapshot_ts) AS clock FROM fact_observation)
    ON isodow(clock) = weekday AND hour(clock) = local_hour
GROUP BY 1, 2
