SELECT sha256(CAST(event_id AS VARCHAR)) AS pk, event_id, user_id, event_type,
       CAST(ts AS TIMESTAMP) AT TIME ZONE 'UTC' AS event_timestamp, CAST(ts AS DATE) AS event_date, value, props,
       CAST(ts AS TIMESTAMP) AT TIME ZONE 'UTC' AS updated_at, 'I' AS op, 'events-1' AS run_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts DESC NULLS LAST, user_id DESC NULLS LAST,
           event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS place
  FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL)
WHERE place = 1
