, run_a AS (
  SELECT *, 'bronze-A' AS run_id, TIMESTAMPTZ '2024-04-15 00:00:00+00' AS run_ts
  FROM bronze WHERE arrived_at < TIMESTAMPTZ '2024-04-15 00:00:00+00'
),
mark AS (SELECT max(updated_at) AS m FROM run_a),
run_b AS (
  SELECT b.*, 'bronze-B' AS run_id, TIMESTAMPTZ '2024-06-30 00:00:00+00' AS run_ts
  FROM bronze b, mark
  WHERE b.arrived_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND (mark.m IS NULL OR b.updated_at > mark.m)
)
SELECT batch_file, user_id, event_type, "timestamp", page, amount, device, run_ts AS ingestion_ts,
       'crawler' AS source, true AS model_input_flag, run_ts AS inference_ts, feature_hash, pk, op,
       updated_at, run_id
FROM (SELECT * FROM run_a UNION ALL SELECT * FROM run_b)
