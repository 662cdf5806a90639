SELECT snapshot_date, count(*) AS documents, sum(vectors)::BIGINT AS vectors FROM {{archive_snapshots}} GROUP BY 1
