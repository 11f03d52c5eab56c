SELECT CAST(rank AS INTEGER) AS rank, user_id, events, share FROM (
  SELECT user_id, count(*) AS events,
         count(*) / sum(count(*)) OVER () AS share,
         row_number() OVER (ORDER BY count(*) DESC, user_id ASC) AS rank
  FROM silver GROUP BY user_id)
WHERE rank <= 100
