SELECT event_date, CAST(rank AS INTEGER) AS rank, page, clicks FROM (
  SELECT event_date, page, clicks,
         row_number() OVER (PARTITION BY event_date ORDER BY clicks DESC, page COLLATE "binary" ASC) AS rank
  FROM (SELECT event_date, page, count(*) AS clicks FROM silver
        WHERE event_type = 'click' AND event_date IS NOT NULL AND page IS NOT NULL
        GROUP BY event_date, page))
WHERE rank <= 10
