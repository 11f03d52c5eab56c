SELECT user_id, last_event_timestamp, last_event_type FROM gold
