SELECT any_value(feature_hash) AS feature_hash, count(*) AS copies, count(DISTINCT batch_file) AS files,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM bronze
GROUP BY user_id, event_type, "timestamp", page, amount, device, raw_op, raw_updated_at, source, model_input_flag
HAVING count(*) > 1
