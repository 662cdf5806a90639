WITH files AS (
    SELECT source_file, max(snapshot_ts) AS snapshot_ts, count(DISTINCT line_no) AS row_count
    FROM staged_states WHERE snapshot_ts IS NOT NULL GROUP BY source_file
)
SELECT source_file, snapshot_ts, max(snapshot_ts) OVER (ORDER BY source_file) AS newest_before,
    (epoch(newest_before) - epoch(snapshot_ts))::BIGINT AS late_seconds, row_count
FROM files QUALIFY late_seconds > 0
