SELECT prefix, count(*) AS observations, count(DISTINCT aircraft_key) AS aircraft, {{carrier_name}} AS name
FROM {{domestic_observations}} GROUP BY prefix
