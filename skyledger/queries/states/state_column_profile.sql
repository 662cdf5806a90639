WITH cells AS (
    SELECT column_name, text, length(text)::DOUBLE AS number
    FROM staged_states UNPIVOT INCLUDE NULLS (text FOR column_name IN (icao24, callsign, origin_country))
    UNION ALL
    SELECT column_name, (number + 0)::VARCHAR, number
    FROM (
        SELECT COLUMNS(* EXCLUDE (icao24, callsign, origin_country, snapshot_ts, source_file, line_no))::DOUBLE,
            epoch(snapshot_ts) AS snapshot_ts
        FROM staged_states
    ) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count, min(number) AS min_value, max(number) AS max_value
FROM cells GROUP BY column_name
