WITH days AS (
    SELECT timezone('UTC', snapshot_ts)::DATE AS snapshot_date, count(DISTINCT aircraft_key) AS aircraft,
        count(*) AS observations, count(*) FILTER (NOT on_ground) AS airborne, count(*) FILTER (on_ground) AS grounded
    FROM fact_observation GROUP BY 1
), aged AS (SELECT *, max(snapshot_date) OVER () - snapshot_date < 14 AS live FROM days)
SELECT snapshot_date, if(live, observations, 0) AS live_rows, if(live, 0, observations) AS archived_rows,
    if(live, 0, aircraft) AS summary_rows, aircraft, observations, airborne, grounded,
    {{airborne_share}} AS utilization_pct
FROM aged
