WITH daily AS (
    SELECT icao24, snapshot_date, count(*) AS observations, count(*) FILTER (NOT on_ground) AS airborne
    FROM {{observations}} GROUP BY 1, 2
)
SELECT d.*, sum(w.observations)::BIGINT AS observations_7d, sum(w.airborne)::BIGINT AS airborne_7d,
    count(*) FILTER (w.airborne > 0)::INTEGER AS days_flown_7d,
    ((2000 * airborne_7d + observations_7d) // (2 * observations_7d) / 10)::DECIMAL(5, 1) AS utilization_7d_pct
FROM daily d JOIN daily w ON w.icao24 = d.icao24 AND d.snapshot_date - w.snapshot_date BETWEEN 0 AND 6
GROUP BY 1, 2, 3, 4
