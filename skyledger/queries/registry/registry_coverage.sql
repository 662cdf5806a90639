SELECT (SELECT count(*) FROM dim_registry) AS registry_rows, (SELECT count(*) FROM {{registry_match}}) AS matched,
    (SELECT count(*) FROM dim_aircraft WHERE origin_country = 'Canada') AS domestic
