SELECT pk, any_value(user_id) AS user_id, any_value(event_type) AS event_type, max(event_ts) AS event_timestamp,
       count(DISTINCT feature_hash) FILTER (WHERE op = 'I') AS insert_payloads, count(*) AS rows
FROM valid GROUP BY pk
HAVING count(DISTINCT feature_hash) FILTER (WHERE op = 'I') > 1
