SELECT file_name, to_timestamp(time) AS snapshot_ts, timezone('UTC', snapshot_ts)::DATE AS snapshot_date,
    len(states) AS vectors
FROM {{parsed_documents}} WHERE status IN ('ok', 'empty')
