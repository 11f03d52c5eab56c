SELECT user_id,
       count(*) FILTER (WHERE event_date >= DATE '2024-05-08') AS events_7d,
       count(*) FILTER (WHERE event_date >= DATE '2024-05-08' AND event_type = 'click') AS clicks_7d,
       count(*) FILTER (WHERE event_date >= DATE '2024-05-08' AND event_type = 'purchase') AS purchases_7d,
       count(*) AS events_28d,
       count(*) FILTER (WHERE event_type = 'click') AS clicks_28d,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases_28d,
       DATE '2024-05-15' AS training_date
FROM silver WHERE event_date >= DATE '2024-04-17' AND event_date < DATE '2024-05-15'
GROUP BY user_id
