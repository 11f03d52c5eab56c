SELECT event_date, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM silver GROUP BY event_date, event_type
