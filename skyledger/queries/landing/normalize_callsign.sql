SELECT callsign, count(*) AS vectors, nullif(regexp_replace(callsign, {{outer_space}}, '', 'g'), '') AS normalized
FROM {{unnest_states}} GROUP BY callsign
