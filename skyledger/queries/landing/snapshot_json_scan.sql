SELECT file_name, status, time, len(states) AS vectors FROM {{parsed_documents}} WHERE status <> 'stray'
