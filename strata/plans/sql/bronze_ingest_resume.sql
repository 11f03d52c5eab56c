, done_files AS (
  SELECT DISTINCT unnest(files) AS batch_file FROM ingest_runs
  WHERE job_name = 'bronze_ingest' AND status = 'SUCCESS'
)
SELECT batch_file, user_id, event_type, "timestamp", page, amount, device,
       TIMESTAMPTZ '2024-06-30 00:00:00+00' AS ingestion_ts, 'crawler' AS source, true AS model_input_flag,
       TIMESTAMPTZ '2024-06-30 00:00:00+00' AS inference_ts, feature_hash, pk, op, updated_at,
       'resume-1' AS run_id
FROM bronze WHERE batch_file NOT IN (SELECT batch_file FROM done_files)
