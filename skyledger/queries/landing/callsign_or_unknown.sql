SELECT callsign, vectors, coalesce(normalized, '(inconnu)') AS shown FROM {{normalize_callsign}}
