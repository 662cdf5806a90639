SELECT pair_id, icao24, mark, e.address AS encoded, d.bare_mark AS decoded, coalesce(e.address = d.address, false) AS ok
FROM identifier_pairs
LEFT JOIN {{all_marks}} e ON e.bare_mark = {{typed_mark}}
LEFT JOIN {{all_marks}} d ON d.address = {{typed_address}}
