WITH valid AS (
    SELECT file_name, if(json_valid(body), body, 'null')::JSON AS document FROM raw_snapshots
), parts AS (
    SELECT file_name, json_type(document) = 'OBJECT' AS readable,
        if(json_type(document, '$.time') IN ('BIGINT', 'UBIGINT'), document ->> '$.time', NULL)::BIGINT AS time,
        coalesce(json_type(document, '$.states'), 'NULL') AS kind,
        json_extract(document, '$.states[*]') AS elements,
        kind IN ('NULL', 'ARRAY') AND len(list_filter(elements, lambda v: json_type(v) <> 'ARRAY')) = 0 AS well_shaped
    FROM valid
)
SELECT file_name, time, if(readable AND well_shaped, elements, []) AS states,
    CASE
        WHEN NOT file_name GLOB 'etats_*.json' THEN 'stray'
        WHEN NOT readable THEN 'unreadable'
        WHEN time IS NULL THEN 'no_time'
        WHEN NOT well_shaped THEN 'bad_states'
        WHEN len(elements) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status
FROM parts
