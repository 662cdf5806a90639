SELECT * FROM staged_states
WHERE snapshot_ts IS NOT NULL AND {{text_fits}}
