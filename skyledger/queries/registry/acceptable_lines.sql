SELECT extract_date, line_no, address AS icao24, mark, manufacturer, model, category
FROM {{strip_text_columns}} JOIN {{all_marks}} ON bare_mark = {{typed_mark}}
WHERE greatest(length(mark) - 10, length(manufacturer) - 60, length(model) - 80, length(category) - 60) <= 0
