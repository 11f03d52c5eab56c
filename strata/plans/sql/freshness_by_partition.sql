SELECT event_type, event_date, count(*) AS rows, max(event_timestamp) AS max_event_timestamp,
       max(updated_at) AS max_updated_at,
       CAST(date_diff('day', CAST(max(updated_at) AT TIME ZONE 'UTC' AS DATE), DATE '2024-05-15') AS INTEGER) AS stale_days
FROM silver GROUP BY event_type, event_date
