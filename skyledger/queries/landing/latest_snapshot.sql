SELECT * FROM {{snapshot_json_scan}} ORDER BY file_name DESC LIMIT 1
