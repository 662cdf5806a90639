SELECT * EXCLUDE (line_no) FROM {{acceptable_lines}}
