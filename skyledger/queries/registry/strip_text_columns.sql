SELECT extract_date, line_no, regexp_replace(COLUMNS(* EXCLUDE (extract_date, line_no)), {{outer_space}}, '', 'g')
FROM {{registry_scan}}
