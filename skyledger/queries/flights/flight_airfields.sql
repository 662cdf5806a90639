WITH points AS (
    SELECT *, if(latitude + longitude IS NOT NULL, [latitude, longitude, altitude], NULL) AS fix FROM {{track_runs}}
), neighboured AS (
    SELECT *, if(was_grounded AND since <= 900, lag(fix) OVER track, NULL) AS stood_before,
        if(next_grounded AND until <= 900, lead(fix) OVER track, NULL) AS stood_after
    FROM points WINDOW track AS (PARTITION BY icao24 ORDER BY t)
), legs AS (
    SELECT icao24, min(snapshot_ts) AS leg_start, max(snapshot_ts) AS leg_end,
        coalesce(max(stood_before), if(arg_min(fix, t)[3] > 3000, NULL, arg_min(fix, t))) AS departure,
        coalesce(max(stood_after), if(arg_max(fix, t)[3] > 3000, NULL, arg_max(fix, t))) AS arrival
    FROM neighboured WHERE NOT on_ground GROUP BY icao24, run
), options AS (
    SELECT place, place[1] AS lat1, place[2] AS lon1, latitude AS lat2, longitude AS lon2, site_y, site_x
    FROM (SELECT departure AS place FROM legs UNION SELECT arrival FROM legs), {{ground_sites}}
), nearest AS MATERIALIZED (
    SELECT * FROM (SELECT *, {{great_circle_m}} AS metres FROM options) WHERE metres <= 30000
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY metres, site_y, site_x) = 1
)
SELECT icao24, leg_start, leg_end, a.site_y AS origin_y, a.site_x AS origin_x,
    b.site_y AS destination_y, b.site_x AS destination_x,
    CASE WHEN origin_y IS NULL THEN if(destination_y IS NULL, 'unplaced', 'inbound')
        WHEN destination_y IS NULL THEN 'outbound'
        WHEN origin_y = destination_y AND origin_x = destination_x THEN 'local' ELSE 'transfer' END AS kind
FROM legs LEFT JOIN nearest a ON a.place = departure LEFT JOIN nearest b ON b.place = arrival
