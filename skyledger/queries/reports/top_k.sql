SELECT row_number() OVER (ORDER BY observations DESC, origin_country NULLS LAST)::INTEGER AS ordinal, *
FROM {{ordered_result}} QUALIFY ordinal <= 5
