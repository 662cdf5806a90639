SELECT icao24, count(*) AS vectors, lower(icao24) AS normalized FROM {{unnest_states}} GROUP BY icao24
