SELECT row_number() OVER (ORDER BY observations DESC, prefix)::INTEGER AS ordinal, *
FROM {{min_group_size}} QUALIFY ordinal <= 15
