SELECT pk, user_id, event_type, event_timestamp, event_date, updated_at, op, feature_hash,
       true AS model_input_flag, 'bronze-1' AS run_id, TIMESTAMPTZ '2024-06-30 00:00:00+00' AS ingestion_ts
FROM silver WHERE event_type = 'click' AND event_date = DATE '2024-03-17'
