-- Whether a state has an address and all its text fits the warehouse.
length(icao24) <= 10 AND coalesce(length(callsign), 0) <= 20 AND coalesce(length(origin_country), 0) <= 100
