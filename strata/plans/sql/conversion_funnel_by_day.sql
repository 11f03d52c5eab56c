SELECT event_date,
       count(*) FILTER (WHERE v) AS viewers, count(*) FILTER (WHERE c) AS carters,
       count(*) FILTER (WHERE b) AS buyers, count(*) FILTER (WHERE v AND c AND b) AS full_funnel
FROM (SELECT event_date, user_id,
             bool_or(event_type = 'view') AS v, bool_or(event_type = 'add_to_cart') AS c,
             bool_or(event_type = 'purchase') AS b
      FROM silver WHERE event_date IS NOT NULL GROUP BY event_date, user_id)
GROUP BY event_date
