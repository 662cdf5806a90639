WITH weeks AS (
    SELECT aircraft_key, date_trunc('week', timezone('UTC', snapshot_ts))::DATE AS week,
        min(week) OVER (PARTITION BY aircraft_key) AS cohort_week
    FROM fact_observation
), sizes AS (SELECT cohort_week, count(DISTINCT aircraft_key) AS cohort_size FROM weeks GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT aircraft_key) AS aircraft,
    cohort_size, ((2000 * aircraft + cohort_size) // (2 * cohort_size) / 10)::DECIMAL(5, 1) AS returning_pct
FROM weeks JOIN sizes USING (cohort_week) GROUP BY 1, 2, 4
