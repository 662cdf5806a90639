SELECT * EXCLUDE (extract_date) FROM {{extract_entries}}
WHERE extract_date = (SELECT max(extract_date) FROM registry_lines)
