, raw AS (
  SELECT event_type, count(*) AS raw_rows,
         count(*) FILTER (WHERE user_id IS NOT NULL AND event_type IS NOT NULL) AS valid_rows
  FROM change_feed GROUP BY event_type
),
k AS (
  SELECT event_type, count(*) AS keys, count(*) FILTER (WHERE op <> 'D') AS live_keys,
         count(*) FILTER (WHERE op = 'D') AS deleted_keys
  FROM winners GROUP BY event_type
)
SELECT raw.event_type, raw_rows, valid_rows, coalesce(keys, 0) AS keys, coalesce(live_keys, 0) AS live_keys,
       coalesce(deleted_keys, 0) AS deleted_keys
FROM raw LEFT JOIN k ON raw.event_type IS NOT DISTINCT FROM k.event_type
