SELECT mark, icao24, count(observation_key) AS observations, count(*) FILTER (NOT on_ground) AS airborne,
    {{airborne_share}} AS utilization_pct
FROM (SELECT DISTINCT mark, icao24 FROM {{encode_marks}} WHERE mark IS NOT NULL)
LEFT JOIN {{observations}} USING (icao24)
GROUP BY mark, icao24
