SELECT user_id, event_type, TIMESTAMPTZ '2024-06-30 00:00:00+00' AS ingestion_ts, true AS model_input_flag,
       TIMESTAMPTZ '2024-06-30 00:00:00+00' AS inference_ts, feature_hash
FROM bronze ORDER BY feature_hash, pk, batch_file LIMIT 10
