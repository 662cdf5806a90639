SELECT timezone('UTC', snapshot_ts)::DATE AS snapshot_date, position_source, count(*) AS states,
    count(*) FILTER (age IS NULL) AS no_position_time, count(*) FILTER (age > 15) AS stale,
    count(*) FILTER (age < 0) AS future, avg(age) AS mean_age, max(age) AS max_age
FROM (SELECT DISTINCT *, epoch(snapshot_ts)::BIGINT - time_position AS age FROM staged_states)
WHERE snapshot_ts IS NOT NULL GROUP BY 1, 2
