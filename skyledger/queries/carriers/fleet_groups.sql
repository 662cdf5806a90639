WITH RECURSIVE uses AS (
    SELECT DISTINCT icao24, callsign FROM {{observations}} WHERE regexp_full_match(callsign, '[A-Z]{3}[0-9]+')
), links AS (
    SELECT DISTINCT a.icao24 AS one, b.icao24 AS other FROM uses a JOIN uses b USING (callsign)
), reached AS (
    SELECT * FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
), members AS (
    SELECT one AS icao24, min(other) AS group_icao24 FROM reached GROUP BY one
), pools AS (
    SELECT group_icao24, count(DISTINCT icao24) AS group_size, count(DISTINCT callsign) AS flight_numbers
    FROM members JOIN uses USING (icao24) GROUP BY group_icao24
)
SELECT * FROM members JOIN pools USING (group_icao24)
