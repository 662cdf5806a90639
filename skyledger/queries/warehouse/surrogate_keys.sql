SELECT (SELECT coalesce(max(aircraft_key), 0) FROM dim_aircraft) + row_number() OVER (ORDER BY icao24) AS aircraft_key,
    icao24, origin_country
FROM {{new_aircraft}}
