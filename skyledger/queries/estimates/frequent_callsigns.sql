SELECT callsign, count(*) AS estimate, sum(count(*)) OVER ()::BIGINT AS total
FROM fact_observation WHERE callsign IS NOT NULL GROUP BY callsign QUALIFY 1000 * estimate > total
