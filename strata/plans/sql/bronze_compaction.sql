, arrivals AS (SELECT batch_file, min(arrived_at) AS file_arrived FROM change_feed GROUP BY batch_file)
SELECT batch_file, user_id, event_type, "timestamp", page, amount, device,
       TIMESTAMPTZ '2024-06-30 00:00:00+00' AS ingestion_ts, 'crawler' AS source, true AS model_input_flag,
       TIMESTAMPTZ '2024-06-30 00:00:00+00' AS inference_ts, feature_hash, pk, op, updated_at, 'bronze-1' AS run_id
FROM (SELECT b.*, row_number() OVER (PARTITION BY pk, feature_hash ORDER BY a.file_arrived, b.batch_file) AS r
      FROM bronze b JOIN arrivals a USING (batch_file))
WHERE r = 1
