SELECT grain, date_trunc(grain, snapshot_date)::DATE AS period_start, origin_country,
    count(DISTINCT aircraft_key) AS aircraft, count(*) AS observations, count(*) FILTER (NOT on_ground) AS airborne,
    {{airborne_share}} AS utilization_pct
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {{observations}}) GROUP BY 1, 2, 3
