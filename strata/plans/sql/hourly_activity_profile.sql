SELECT CAST(isodow(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM silver WHERE event_timestamp IS NOT NULL GROUP BY ALL
