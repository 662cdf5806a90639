SELECT * EXCLUDE (line_no) FROM {{clean_states}}
