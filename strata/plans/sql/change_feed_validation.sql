SELECT batch_file, arrived_at, user_id, event_type, "timestamp", page, amount, device, op, updated_at, source,
       model_input_flag, reasons
FROM (SELECT *, list_filter([
         CASE WHEN user_id IS NULL THEN 'null_user_id' END,
         CASE WHEN event_type IS NULL THEN 'null_event_type' END,
         CASE WHEN event_ts IS NULL THEN 'bad_timestamp' END,
         CASE WHEN updated_at IS NOT NULL AND upd_ts IS NULL THEN 'bad_updated_at' END,
         CASE WHEN op IS NOT NULL AND op NOT IN ('I', 'U', 'D') THEN 'bad_op' END], lambda x: x IS NOT NULL) AS reasons
      FROM feed)
WHERE len(reasons) > 0
