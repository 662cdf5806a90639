WITH standing AS (
    SELECT *, max(if(was_grounded AND since <= 900, NULL, snapshot_ts))
        OVER (PARTITION BY icao24 ORDER BY snapshot_ts) AS stop_start
    FROM {{arriving_steps}} WHERE on_ground
)
SELECT icao24, stop_start, snapshot_ts AS alert_ts, callsign
FROM standing WHERE epoch(snapshot_ts) - epoch(stop_start) >= 1800
QUALIFY row_number() OVER (PARTITION BY icao24, stop_start ORDER BY snapshot_ts) = 1
