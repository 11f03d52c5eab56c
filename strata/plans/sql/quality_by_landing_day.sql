SELECT arrival_date, rows, null_user_id, null_event_type, bad_timestamp, bad_op, repeated_rows,
       null_user_id = 0 AND null_event_type = 0 AND bad_timestamp = 0 AND bad_op = 0 AND repeated_rows = 0 AS passed
FROM (
  SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, sum(n) AS rows,
         coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0) AS null_user_id,
         coalesce(sum(n) FILTER (WHERE event_type IS NULL), 0) AS null_event_type,
         coalesce(sum(n) FILTER (WHERE event_ts IS NULL), 0) AS bad_timestamp,
         coalesce(sum(n) FILTER (WHERE op IS NOT NULL AND op NOT IN ('I', 'U', 'D')), 0) AS bad_op,
         sum(n) - count(*) AS repeated_rows
  FROM (SELECT batch_file, arrived_at, user_id, event_type, "timestamp", page, amount, device, op, updated_at,
               source, model_input_flag, any_value(event_ts) AS event_ts, count(*) AS n
        FROM feed GROUP BY ALL)
  GROUP BY 1)
