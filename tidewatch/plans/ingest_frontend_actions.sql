-- frontend_actions rows: actions with a session and a parseable time (DuckDB dialect).
SELECT event_time, session_id, user_id, event_type, element, properties_json::VARCHAR AS properties, metadata
FROM {frontend_checked} WHERE session_id IS NOT NULL AND event_time IS NOT NULL
