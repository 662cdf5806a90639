SELECT icao24, origin_country FROM {{accepted_states}}
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY source_file, line_no) = 1
