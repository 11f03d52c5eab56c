SELECT user_id, event_timestamp, count(*) AS rows, count(DISTINCT event_type) AS event_types
FROM silver GROUP BY user_id, event_timestamp HAVING count(*) > 1
