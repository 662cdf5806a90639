SELECT * EXCLUDE (line_no) FROM {{acceptable_lines}}
QUALIFY row_number() OVER (PARTITION BY extract_date, icao24 ORDER BY line_no) = 1
