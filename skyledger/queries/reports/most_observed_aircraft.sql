SELECT row_number() OVER (ORDER BY count(*) DESC, icao24)::INTEGER AS ordinal, icao24, origin_country,
    count(*) AS observations, count(*) FILTER (on_ground) AS grounded, {{mean_of_millionths}} AS avg_altitude
FROM (SELECT *, (altitude * 1e6)::BIGINT AS millionths FROM {{observations}})
GROUP BY icao24, origin_country QUALIFY ordinal <= 10
