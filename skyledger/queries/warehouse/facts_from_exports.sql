-- What loading the exports appends, without the keys, which the load is free to choose.
WITH accepted AS (
    SELECT * FROM {{states_csv_scan}} WHERE snapshot_ts IS NOT NULL AND {{text_fits}}
)
SELECT * EXCLUDE (source_file, line_no) FROM {{accepted_as_facts}}
