-- Logins with the user id replaced by SHA-256 of the salt and the id (DuckDB dialect).
SELECT event_id, event_time, sha256('rotate-2026-q1:' || user_id::VARCHAR) AS pseudo_user, ip, user_agent FROM logins
