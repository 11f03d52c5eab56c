-- Shared definitions for the reference queries (DuckDB dialect), over views
-- named after the raw tables.  feed parses the two time texts; bronze adds the
-- change columns of a full load; silver keeps the latest live version per key;
-- gold is the 2024-05-15 feature snapshot.
WITH feed AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
           THEN try_cast("timestamp" AS TIMESTAMPTZ)
         WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
           THEN try_cast("timestamp" || 'Z' AS TIMESTAMPTZ) END AS event_ts,
    CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
           THEN try_cast(updated_at AS TIMESTAMPTZ)
         WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
           THEN try_cast(updated_at || 'Z' AS TIMESTAMPTZ) END AS upd_ts
  FROM change_feed
),
bronze AS (
  SELECT batch_file, arrived_at, user_id, event_type, "timestamp", page, amount, device,
         coalesce(op, 'I') AS op,
         coalesce(upd_ts, event_ts) AS updated_at,
         event_ts,
         feed.op AS raw_op, feed.updated_at AS raw_updated_at, source, model_input_flag,
         sha256(concat_ws('||', user_id, event_type,
                strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'))) AS pk,
         sha256(concat_ws('||',
                coalesce(user_id, '\N'), coalesce(event_type, '\N'), coalesce("timestamp", '\N'),
                coalesce(page, '\N'), coalesce(printf('%.2f', amount), '\N'), coalesce(device, '\N'),
                coalesce(op, '\N'), coalesce(updated_at, '\N'), coalesce(source, '\N'),
                coalesce(CASE WHEN model_input_flag THEN 'true' WHEN NOT model_input_flag THEN 'false' END, '\N')
         )) AS feature_hash
  FROM feed
),
valid AS (
  SELECT * FROM bronze WHERE user_id IS NOT NULL AND event_type IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY pk ORDER BY updated_at DESC NULLS LAST,
           CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
           feature_hash DESC) AS rn,
         count(*) OVER (PARTITION BY pk) AS versions
  FROM valid
),
winners AS (
  SELECT * FROM ranked WHERE rn = 1
),
silver AS (
  SELECT pk, user_id, event_type, event_ts AS event_timestamp,
         CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
         updated_at, op, feature_hash, page, amount
  FROM winners WHERE op <> 'D'
),
last_event AS (
  SELECT user_id, event_timestamp AS last_event_timestamp, event_type AS last_event_type,
         feature_hash AS last_feature_hash
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                  ORDER BY event_timestamp DESC NULLS LAST, pk DESC) AS r FROM silver)
  WHERE r = 1
),
gold AS (
  SELECT c.user_id, c.click_count, c.purchase_count, c.max_event_timestamp,
         l.last_event_timestamp, l.last_event_type, l.last_feature_hash,
         CAST(date_diff('day', CAST(l.last_event_timestamp AT TIME ZONE 'UTC' AS DATE), DATE '2024-05-15') AS INTEGER)
           AS days_since_last_event,
         CAST(date_diff('day', CAST(c.max_event_timestamp AT TIME ZONE 'UTC' AS DATE), DATE '2024-05-15') AS INTEGER)
           AS data_freshness_days,
         DATE '2024-05-15' AS training_date
  FROM (SELECT user_id,
               count(*) FILTER (WHERE event_type = 'click') AS click_count,
               count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
               max(event_timestamp) AS max_event_timestamp
        FROM silver GROUP BY user_id) c
  JOIN last_event l USING (user_id)
)
