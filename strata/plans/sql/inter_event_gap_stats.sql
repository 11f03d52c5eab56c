SELECT user_id, count(*) AS gaps, min(g) AS min_gap_s, avg(g) AS mean_gap_s, max(g) AS max_gap_s
FROM (SELECT user_id,
             (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp))) / 1e6 AS g
      FROM silver WHERE event_timestamp IS NOT NULL)
WHERE g IS NOT NULL GROUP BY user_id
