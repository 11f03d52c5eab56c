SELECT job_name, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status IS NULL) AS unfinished,
       max(finished_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at,
       avg((epoch(finished_at) - epoch(started_at)) / 60.0) FILTER (WHERE status = 'SUCCESS') AS mean_success_minutes,
       (epoch(TIMESTAMPTZ '2024-06-30 00:00:00+00') - epoch(max(finished_at) FILTER (WHERE status = 'SUCCESS'))) / 3600.0
         AS hours_since_success
FROM (SELECT DISTINCT * FROM ingest_runs) GROUP BY job_name
