SELECT pk, user_id, event_type, event_ts AS event_timestamp, updated_at AS deleted_at, versions
FROM winners WHERE op = 'D'
