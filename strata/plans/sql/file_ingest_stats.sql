SELECT batch_file, max(arrived_at) AS arrived_at, count(*) AS rows,
       count(*) FILTER (WHERE op = 'I') AS inserts, count(*) FILTER (WHERE op = 'U') AS updates,
       count(*) FILTER (WHERE op = 'D') AS deletes, count(*) FILTER (WHERE op IS NULL) AS plain_events,
       count(*) FILTER (WHERE op IS NOT NULL AND op NOT IN ('I', 'U', 'D')) AS other_ops,
       count(*) FILTER (WHERE user_id IS NULL OR event_type IS NULL OR event_ts IS NULL) AS invalid_rows,
       min(coalesce(upd_ts, event_ts)) AS min_updated_at, max(coalesce(upd_ts, event_ts)) AS max_updated_at
FROM feed GROUP BY batch_file
