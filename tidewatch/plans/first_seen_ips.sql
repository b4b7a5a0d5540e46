-- First login per user and IP; new unless it is the user's very first login (DuckDB dialect).
WITH l AS (
    SELECT event_id, event_time, user_id, lower(regexp_replace(ip, '^\s+|\s+$', '', 'g')) AS ip
    FROM logins QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
c AS (SELECT * FROM l WHERE ip IS NOT NULL AND ip <> ''),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY user_id, ip ORDER BY event_time, event_id) = 1),
b AS (SELECT user_id, event_id AS base_id FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) = 1)
SELECT f.user_id, f.ip, f.event_id, f.event_time AS first_seen, f.event_id <> b.base_id AS is_new
FROM f JOIN b USING (user_id)
