SELECT pair_id, mark, address AS icao24 FROM identifier_pairs LEFT JOIN {{all_marks}} ON bare_mark = {{typed_mark}}
