, lags AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
         (epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6 AS lag_s
  FROM feed WHERE event_ts IS NOT NULL
)
SELECT event_date, count(*) AS rows,
       quantile_disc(lag_s, 0.5) AS lag_p50_s, quantile_disc(lag_s, 0.95) AS lag_p95_s, max(lag_s) AS max_lag_s
FROM lags GROUP BY event_date
