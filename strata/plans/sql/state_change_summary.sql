SELECT event_type,
       count(*) FILTER (WHERE l2 AND NOT l1) AS inserted,
       count(*) FILTER (WHERE l1 AND l2 AND h1 <> h2) AS updated,
       count(*) FILTER (WHERE l1 AND NOT l2) AS deleted,
       count(*) FILTER (WHERE l1 AND l2 AND h1 = h2) AS unchanged
FROM (
  SELECT coalesce(s2.pk, s1.pk) AS pk,
         CASE WHEN s2.pk IS NOT NULL THEN s2.event_type ELSE s1.event_type END AS event_type,
         s1.pk IS NOT NULL AS l1, s2.pk IS NOT NULL AS l2, s1.feature_hash AS h1, s2.feature_hash AS h2
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY updated_at DESC NULLS LAST,
             CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC, feature_hash DESC) AS r
        FROM valid WHERE updated_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00') WHERE r = 1 AND op <> 'D') s1
  FULL OUTER JOIN
       (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY updated_at DESC NULLS LAST,
             CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC, feature_hash DESC) AS r
        FROM valid WHERE updated_at <= TIMESTAMPTZ '2024-04-15 00:00:00+00') WHERE r = 1 AND op <> 'D') s2
  ON s1.pk = s2.pk)
GROUP BY event_type
HAVING count(*) FILTER (WHERE l1 OR l2) > 0
