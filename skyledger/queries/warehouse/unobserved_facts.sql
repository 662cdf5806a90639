-- Of the rows of "accepted", the first per aircraft and time that the warehouse has no fact for.
SELECT * EXCLUDE (source_file, line_no)
FROM {{accepted_as_facts}} ANTI JOIN {{observations}} USING (icao24, snapshot_ts)
QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_ts ORDER BY source_file, line_no) = 1
