WITH weeks AS (
    SELECT prefix, date_trunc('week', snapshot_date)::DATE AS week_start, count(*) AS observations,
        count(DISTINCT aircraft_key) AS aircraft, sum(count(*)) OVER (PARTITION BY week_start) AS total
    FROM {{domestic_observations}} GROUP BY 1, 2
)
SELECT w.* EXCLUDE (total), ((2000 * w.observations + w.total) // (2 * w.total) / 10)::DECIMAL(5, 1) AS share_pct,
    coalesce(p.observations, 0) AS previous_observations,
    (sign(w.observations - p.observations) * (
        (2000 * abs(w.observations - p.observations) + p.observations) // (2 * p.observations)
    ) / 10)::DECIMAL(18, 1) AS change_pct
FROM weeks w LEFT JOIN weeks p ON p.prefix = w.prefix AND p.week_start = w.week_start - 7
