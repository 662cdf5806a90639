WITH stays AS (
    SELECT icao24, left(first(last_callsign ORDER BY t), 3) AS prefix, max(t + until) - min(t) AS seconds
    FROM {{track_runs}} WHERE on_ground GROUP BY icao24, run
    HAVING bool_or(NOT was_grounded AND since <= 900) AND bool_or(NOT next_grounded AND until <= 900)
)
SELECT prefix, count(*) AS turnarounds, count(DISTINCT icao24) AS aircraft,
    list(seconds ORDER BY seconds)[(turnarounds + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * turnarounds + 9) // 10] AS p90_seconds
FROM stays WHERE prefix IS NOT NULL GROUP BY prefix
