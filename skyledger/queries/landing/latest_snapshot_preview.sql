WITH newest AS (
    SELECT * FROM {{parsed_documents}} WHERE status <> 'stray' ORDER BY file_name DESC LIMIT 1
), listed AS (
    SELECT file_name, len(states) AS vectors, generate_subscripts(states, 1)::INTEGER AS ordinal, unnest(states) AS v
    FROM newest
)
SELECT file_name, vectors, ordinal, v ->> 0 AS icao24,
    coalesce(nullif(regexp_replace(v ->> 1, {{outer_space}}, '', 'g'), ''), '(inconnu)') AS callsign,
    v ->> 2 AS origin_country, try_cast(v ->> 7 AS DOUBLE) AS baro_altitude
FROM listed WHERE ordinal <= 5
