WITH listed AS (
    SELECT time, file_name AS source_file, generate_subscripts(states, 1) AS line_no, unnest(states) AS v
    FROM {{parsed_documents}} WHERE status = 'ok'
)
SELECT v ->> 0 AS icao24, v ->> 1 AS callsign, v ->> 2 AS origin_country,
    try_cast(v ->> 3 AS BIGINT) AS time_position, try_cast(v ->> 4 AS BIGINT) AS last_contact,
    try_cast(v ->> 5 AS DOUBLE) AS longitude, try_cast(v ->> 6 AS DOUBLE) AS latitude,
    try_cast(v ->> 7 AS DOUBLE) AS baro_altitude, try_cast(v ->> 8 AS BOOLEAN) AS on_ground,
    try_cast(v ->> 9 AS DOUBLE) AS ground_speed, try_cast(v ->> 10 AS DOUBLE) AS heading,
    try_cast(v ->> 11 AS DOUBLE) AS vertical_rate, v ->> 12 AS sensors, try_cast(v ->> 13 AS DOUBLE) AS geo_altitude,
    v ->> 14 AS squawk, try_cast(v ->> 15 AS BOOLEAN) AS spi, try_cast(v ->> 16 AS INTEGER) AS position_source,
    time, source_file, line_no
FROM listed
