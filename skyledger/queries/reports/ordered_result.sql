SELECT origin_country, count(DISTINCT aircraft_key) AS aircraft, count(*) AS observations,
    count(*) FILTER (NOT on_ground) AS airborne
FROM {{observations}} GROUP BY origin_country ORDER BY observations DESC, origin_country NULLS LAST
