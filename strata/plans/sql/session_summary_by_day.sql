SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS session_date, count(*) AS sessions,
       count(DISTINCT user_id) AS users, avg(events) AS mean_events,
       avg(epoch(session_end) - epoch(session_start)) AS mean_duration_s,
       count(*) FILTER (WHERE events = 1) AS bounces
FROM (SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events
      FROM (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                        OVER (PARTITION BY user_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS sid
            FROM (SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev
                  FROM silver WHERE event_timestamp IS NOT NULL))
      GROUP BY user_id, sid)
GROUP BY 1
