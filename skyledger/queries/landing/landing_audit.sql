WITH documents AS {{parsed_documents}}, good AS (
    SELECT file_name, len(states) AS vectors,
        len(list_filter(states, lambda v: json_array_length(v) < 17)) AS short_vectors,
        len(list_filter(states, lambda v: json_array_length(v) > 17)) AS long_vectors,
        len(list_filter(states, lambda v: (v ->> 0) IS NULL)) AS no_address,
        nullif(min(file_name) OVER (PARTITION BY time), file_name) AS replay_of
    FROM documents WHERE status = 'ok'
)
SELECT file_name, status, good.* EXCLUDE (file_name) FROM documents LEFT JOIN good USING (file_name)
