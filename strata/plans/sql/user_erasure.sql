, rows AS (
  SELECT 'bronze' AS layer, user_id FROM bronze
  UNION ALL SELECT 'silver', user_id FROM silver
  UNION ALL SELECT 'gold', user_id FROM gold
),
marked AS (
  SELECT layer, coalesce(lower(trim(user_id, E' \t\n\r')) IN ('u0000000001', 'u9000000002'), false) AS erased FROM rows
)
SELECT layer, count(*) AS rows_before, count(*) FILTER (WHERE erased) AS rows_erased, count(*) FILTER (WHERE NOT erased) AS rows_after
FROM marked GROUP BY layer
