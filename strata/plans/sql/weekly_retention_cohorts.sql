SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS week_offset,
       cohort_size, active_users
FROM (
  SELECT cohort_week, week, count(*) AS active_users,
         max(count(*)) OVER (PARTITION BY cohort_week) AS cohort_size
  FROM (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
              FROM silver WHERE event_date IS NOT NULL))
  GROUP BY cohort_week, week)
