SELECT source_file,
    row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, origin_country)::INTEGER AS ordinal,
    origin_country, count(*) AS observations
FROM (SELECT DISTINCT * FROM staged_states) WHERE origin_country IS NOT NULL
GROUP BY source_file, origin_country QUALIFY ordinal <= 5
