WITH files AS (
    SELECT file_name, regexp_split_to_array(body, '\r?\n') AS lines
    FROM state_exports WHERE file_name GLOB 'etats_*.csv'
), lines AS (
    SELECT file_name AS source_file, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM files
), fields AS (
    SELECT source_file, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
    ) AS f
    FROM lines WHERE line_no > 0
)
SELECT f[1] AS icao24, f[2] AS callsign, f[3] AS origin_country,
    try_cast(f[4] AS BIGINT) AS time_position, try_cast(f[5] AS BIGINT) AS last_contact,
    try_cast(f[6] AS DOUBLE) AS longitude, try_cast(f[7] AS DOUBLE) AS latitude,
    try_cast(f[8] AS DOUBLE) AS baro_altitude, try_cast(f[9] AS BOOLEAN) AS on_ground,
    try_cast(f[10] AS DOUBLE) AS ground_speed, try_cast(f[11] AS DOUBLE) AS heading,
    try_cast(f[12] AS DOUBLE) AS vertical_rate, try_cast(f[13] AS DOUBLE) AS geo_altitude,
    try_cast(f[14] AS INTEGER) AS position_source, try_cast(f[15] AS TIMESTAMPTZ) AS snapshot_ts, source_file, line_no
FROM fields WHERE len(f) = 15
