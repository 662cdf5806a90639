SELECT source_file, line_no, to_timestamp(time) AS snapshot_ts, to_timestamp(time_position) AS position_ts,
    to_timestamp(last_contact) AS contact_ts
FROM {{unnest_states}}
