WITH compared AS (
    SELECT timezone('UTC', snapshot_ts)::DATE AS snapshot_date, row_number() OVER loads = 1 AS kept,
        (callsign, latitude, longitude, altitude, ground_speed, on_ground) AS readings,
        first_value(readings) OVER loads IS NOT DISTINCT FROM readings AS same
    FROM fact_observation WINDOW loads AS (PARTITION BY aircraft_key, snapshot_ts ORDER BY observation_key)
)
SELECT snapshot_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    count(*) FILTER (NOT kept AND same) AS exact_repeats, count(*) FILTER (NOT same) AS conflicts
FROM compared GROUP BY snapshot_date
