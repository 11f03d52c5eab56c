SELECT user_id, event_date, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       min(event_timestamp) AS first_event_ts, max(event_timestamp) AS last_event_ts
FROM silver GROUP BY user_id, event_date
