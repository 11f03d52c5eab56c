SELECT pk, user_id, event_type, event_ts AS event_timestamp,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, updated_at, op, feature_hash,
       true AS model_input_flag, 'bronze-1' AS run_id, TIMESTAMPTZ '2024-06-30 00:00:00+00' AS ingestion_ts
FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY updated_at DESC NULLS LAST,
             CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC, feature_hash DESC) AS r
      FROM valid WHERE updated_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
WHERE r = 1 AND op <> 'D'
