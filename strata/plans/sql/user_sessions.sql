SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev
            FROM silver WHERE event_timestamp IS NOT NULL))
GROUP BY user_id, sid
