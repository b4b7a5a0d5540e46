-- New-IP login then a withdrawal of at least 1,000 by the same user within [login, login + 1 hour) (DuckDB dialect).
WITH n AS (SELECT * FROM {first_seen_ips} WHERE is_new),
w AS (SELECT * FROM {ingest_transfers} WHERE kind = 'withdrawal' AND amount >= 1000)
SELECT n.user_id, n.event_id AS login_event_id, n.ip, n.first_seen AS login_time, w.event_id AS withdrawal_event_id,
       w.event_time AS withdrawal_time, w.amount, w.asset
FROM n JOIN w ON n.user_id = w.user_id
WHERE w.event_time >= n.first_seen AND w.event_time < n.first_seen + INTERVAL 1 HOUR
