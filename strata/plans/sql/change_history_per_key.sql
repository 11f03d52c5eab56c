SELECT pk, CAST(row_number() OVER (PARTITION BY pk ORDER BY updated_at ASC NULLS FIRST,
         CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END ASC, feature_hash ASC) AS INTEGER) AS version_no,
       feature_hash, user_id, event_type, op, updated_at, copies,
       row_number() OVER (PARTITION BY pk ORDER BY updated_at ASC NULLS FIRST,
         CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END ASC, feature_hash ASC)
         = count(*) OVER (PARTITION BY pk) AS is_latest,
       (row_number() OVER (PARTITION BY pk ORDER BY updated_at ASC NULLS FIRST,
         CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END ASC, feature_hash ASC)
         = count(*) OVER (PARTITION BY pk)) AND op <> 'D' AS live
FROM (SELECT pk, feature_hash, any_value(user_id) AS user_id, any_value(event_type) AS event_type,
             any_value(op) AS op, any_value(updated_at) AS updated_at, count(*) AS copies
      FROM valid GROUP BY pk, feature_hash)
