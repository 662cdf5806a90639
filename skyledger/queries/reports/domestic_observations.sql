SELECT *, left(callsign, 3) AS prefix FROM {{observations}} WHERE origin_country = 'Canada' AND callsign IS NOT NULL
