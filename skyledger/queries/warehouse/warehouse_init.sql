WITH declared(table_name, names, kinds, row_count, counts) AS (
    SELECT 'dim_aircraft', ['aircraft_key', 'icao24', 'origin_country'], ['bigint', 'string', 'string'], count(*),
        [count(aircraft_key), count(icao24), count(origin_country)]
    FROM dim_aircraft
    UNION ALL
    SELECT 'dim_registry', ['icao24', 'mark', 'manufacturer', 'model', 'category'],
        ['string', 'string', 'string', 'string', 'string'], count(*),
        [count(icao24), count(mark), count(manufacturer), count(model), count(category)]
    FROM dim_registry
    UNION ALL
    SELECT 'fact_observation',
        ['observation_key', 'aircraft_key', 'snapshot_ts', 'callsign', 'latitude', 'longitude', 'altitude',
            'ground_speed', 'on_ground', 'source_file', 'line_no', 'snapshot_date'],
        ['bigint', 'bigint', 'timestamp', 'string', 'double', 'double', 'double',
            'double', 'boolean', 'string', 'bigint', 'date'],
        count(*),
        [count(observation_key), count(aircraft_key), count(snapshot_ts), count(callsign), count(latitude),
            count(longitude), count(altitude), count(ground_speed), count(on_ground), 0, 0, count(snapshot_ts)]
    FROM fact_observation
)
SELECT table_name, unnest(range(1, len(names) + 1))::INT AS ordinal, unnest(names) AS column_name,
    unnest(kinds) AS data_type, row_count, unnest(counts) AS filled
FROM declared
