SELECT row_number() OVER (ORDER BY observations DESC, prefix)::INTEGER AS ordinal, prefix, name, observations
FROM {{airline_names}} QUALIFY ordinal <= 10
