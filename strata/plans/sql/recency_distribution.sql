SELECT days_since_last_event, count(*) AS users FROM gold GROUP BY days_since_last_event
