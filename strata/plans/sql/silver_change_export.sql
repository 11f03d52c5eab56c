, old_state AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pk ORDER BY updated_at DESC NULLS LAST,
             CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC, feature_hash DESC) AS place
    FROM valid WHERE arrived_at < TIMESTAMPTZ '2024-04-15 00:00:00+00')
  WHERE place = 1 AND op <> 'D'
),
new_state AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pk ORDER BY updated_at DESC NULLS LAST,
             CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC, feature_hash DESC) AS place
    FROM valid WHERE arrived_at < TIMESTAMPTZ '2024-04-22 00:00:00+00')
  WHERE place = 1 AND op <> 'D'
),
changed AS (
  SELECT CASE WHEN o.pk IS NULL THEN 'insert' WHEN n.pk IS NULL THEN 'delete' ELSE 'update' END AS change,
         coalesce(n.pk, o.pk) AS pk, n.pk IS NULL AS gone
  FROM old_state o FULL JOIN new_state n ON o.pk = n.pk
  WHERE o.pk IS NULL OR n.pk IS NULL OR o.feature_hash <> n.feature_hash
)
SELECT c.pk, change, user_id, event_type, event_ts AS event_timestamp,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, updated_at, feature_hash
FROM changed c JOIN (SELECT false AS gone, * FROM new_state UNION ALL SELECT true, * FROM old_state) s
  ON s.pk = c.pk AND s.gone = c.gone
