WITH intervals AS (
    SELECT icao24, was_grounded, t - since AS t0, t, unnest(range((t - since) // 86400, t // 86400 + 1)) AS day
    FROM {{track_runs}} WHERE since <= 900 AND was_grounded IS NOT NULL
), daily AS (
    SELECT icao24, day, sum(seconds)::BIGINT AS observations, sum(if(was_grounded, 0, seconds))::BIGINT AS airborne
    FROM (SELECT *, least(t, (day + 1) * 86400) - greatest(t0, day * 86400) AS seconds FROM intervals)
    GROUP BY icao24, day
)
SELECT icao24, DATE '1970-01-01' + day::INTEGER AS snapshot_date, airborne AS airborne_seconds,
    observations - airborne AS ground_seconds, {{airborne_share}} AS utilization_pct
FROM daily WHERE observations > 0
