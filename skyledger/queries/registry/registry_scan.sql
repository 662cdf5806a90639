WITH decoded AS (
    -- Latin-1 bytes are their own code points, so each can be spelled as a JSON escape.
    SELECT extract_date, line_no, ('"' || regexp_replace(hex(raw_line), '..', '\\u00\0', 'g') || '"') ->> '$' AS line
    FROM registry_lines
), fields AS (
    SELECT extract_date, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
    ) AS f
    FROM decoded
)
SELECT extract_date, line_no, f[1] AS mark, f[4] AS manufacturer, f[5] AS model, f[11] AS category FROM fields
