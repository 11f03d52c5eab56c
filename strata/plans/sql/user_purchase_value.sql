SELECT user_id, count(*) AS purchases, sum(amount) AS total_amount, max(amount) AS max_amount
FROM silver WHERE event_type = 'purchase' GROUP BY user_id
