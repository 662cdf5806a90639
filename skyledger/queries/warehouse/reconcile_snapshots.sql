WITH landed AS (
    SELECT * FROM {{clean_states}} WHERE {{text_fits}}
    QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_ts ORDER BY source_file, line_no) = 1
), loaded AS (
    SELECT *, count(*) OVER (PARTITION BY icao24, snapshot_ts) - 1 AS repeats FROM {{observations}}
    QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_ts ORDER BY observation_key) = 1
), polls AS (
    SELECT snapshot_ts, count(line_no) AS n_landed, count(observation_key) AS n_loaded,
        count(line_no + observation_key) AS n_both,
        count(line_no + observation_key) FILTER (
            a.callsign IS NOT DISTINCT FROM b.callsign AND a.latitude IS NOT DISTINCT FROM b.latitude
            AND a.longitude IS NOT DISTINCT FROM b.longitude AND a.baro_altitude IS NOT DISTINCT FROM b.altitude
            AND a.ground_speed IS NOT DISTINCT FROM b.ground_speed AND a.on_ground IS NOT DISTINCT FROM b.on_ground
        ) AS matching,
        coalesce(sum(repeats), 0)::BIGINT AS doubled
    FROM landed a FULL JOIN loaded b USING (icao24, snapshot_ts) GROUP BY snapshot_ts
)
SELECT snapshot_ts,
    CASE WHEN n_loaded = 0 THEN 'not_loaded' WHEN n_landed = 0 THEN 'no_source'
        WHEN n_landed + n_loaded + doubled > 2 * matching THEN 'mismatch' ELSE 'ok' END AS status,
    matching, n_both - matching AS differing, n_landed - n_both AS missing, n_loaded - n_both AS unexpected, doubled
FROM polls
