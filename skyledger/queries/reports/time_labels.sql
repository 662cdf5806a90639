SELECT snapshot_ts, strftime(utc, '%d/%m %H:%M') AS label, strftime(utc, '%Y%m%d_%H%M%S') AS file_stamp,
    strftime(utc, '%d/%m/%Y %H:%M') AS report_stamp
FROM (SELECT DISTINCT snapshot_ts, timezone('UTC', snapshot_ts) AS utc FROM fact_observation)
