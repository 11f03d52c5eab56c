, tagged AS (SELECT arrived_at, updated_at FROM bronze),
marks AS (
  SELECT arrived_at, max(mu) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM (SELECT arrived_at, max(updated_at) AS mu FROM tagged GROUP BY arrived_at)
)
SELECT CAST(t.arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       CASE WHEN t.updated_at IS NULL THEN 'unknown'
            WHEN t.arrived_at - t.updated_at < INTERVAL 1 HOUR THEN '<1h'
            WHEN t.arrived_at - t.updated_at < INTERVAL 1 DAY THEN '1h-1d'
            WHEN t.arrived_at - t.updated_at < INTERVAL 7 DAY THEN '1d-7d'
            ELSE '>=7d' END AS band,
       count(*) AS rows,
       count(*) FILTER (WHERE t.updated_at <= m.mark) AS behind_mark
FROM tagged t JOIN marks m USING (arrived_at)
GROUP BY 1, 2
