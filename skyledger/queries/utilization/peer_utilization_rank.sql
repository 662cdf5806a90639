WITH members AS (
    SELECT icao24, manufacturer, model, count(*) AS observations, count(*) FILTER (NOT on_ground) AS airborne,
        {{airborne_share}} AS utilization_pct
    FROM {{observations}} JOIN dim_registry USING (icao24)
    WHERE manufacturer IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 5
)
SELECT *, count(*) OVER kind AS peers, rank() OVER (kind ORDER BY utilization_pct DESC) AS peer_rank,
    (sum(2000 * airborne + observations) OVER kind // sum(2 * observations) OVER kind / 10)::DECIMAL(5, 1)
        AS peer_utilization_pct
FROM members WINDOW kind AS (PARTITION BY manufacturer, model)
