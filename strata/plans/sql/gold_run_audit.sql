SELECT 'gold-20240515' AS run_id, 'gold_user_features' AS job_name, (SELECT count(*) FROM silver) AS rows_in,
       (SELECT count(*) FROM gold) AS rows_out,
       strftime(max(event_timestamp) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS max_event_timestamp,
       date_diff('day', CAST(max(event_timestamp) AT TIME ZONE 'UTC' AS DATE), DATE '2024-05-15') AS freshness_days,
       '2024-05-15T06:00:00Z' AS run_timestamp, 'SUCCESS' AS status
FROM silver
