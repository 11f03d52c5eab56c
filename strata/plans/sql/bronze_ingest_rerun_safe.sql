, run_a AS (
  SELECT * FROM bronze WHERE arrived_at < TIMESTAMPTZ '2024-04-15 00:00:00+00'
),
mark AS (SELECT max(updated_at) AS m FROM run_a)
SELECT batch_file, user_id, event_type, "timestamp", page, amount, device,
       TIMESTAMPTZ '2024-06-30 00:00:00+00' AS ingestion_ts, 'crawler' AS source, true AS model_input_flag,
       TIMESTAMPTZ '2024-06-30 00:00:00+00' AS inference_ts, feature_hash, pk, op, updated_at,
       'bronze-B' AS run_id
FROM bronze b, mark
WHERE b.arrived_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00'
  AND b.updated_at > mark.m - INTERVAL 3 DAY
  AND b.feature_hash NOT IN (SELECT feature_hash FROM run_a)
