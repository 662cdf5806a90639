SELECT *, false AS is_new FROM dim_aircraft UNION ALL SELECT *, true FROM {{surrogate_keys}}
