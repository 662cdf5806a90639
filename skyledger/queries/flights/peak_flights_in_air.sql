WITH flown AS (
    SELECT origin_country, min(t) AS t1, max(t) AS t2 FROM {{track_runs}} WHERE NOT on_ground
    GROUP BY origin_country, icao24, run
), by_day AS (
    SELECT *, greatest(t1, day * 86400) AS instant
    FROM (SELECT *, unnest(range(t1 // 86400, t2 // 86400 + 1)) AS day FROM flown)
), counted AS (
    SELECT i.origin_country, i.day, i.instant, count(*) AS legs,
        count(*) FILTER (i.instant BETWEEN l.t1 AND l.t2) AS peak
    FROM (SELECT DISTINCT origin_country, day, instant FROM by_day) i
    JOIN by_day l ON l.day = i.day AND l.origin_country IS NOT DISTINCT FROM i.origin_country
    GROUP BY 1, 2, 3
)
SELECT origin_country, DATE '1970-01-01' + day::INTEGER AS snapshot_date, legs, peak, to_timestamp(instant) AS peak_ts
FROM counted QUALIFY row_number() OVER (PARTITION BY origin_country, day ORDER BY peak DESC, instant) = 1
