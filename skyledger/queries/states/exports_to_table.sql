SELECT * FROM {{states_csv_scan}}
