-- Each withdrawal with the user's latest daily profile available (next midnight) at its time (DuckDB dialect).
WITH t AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
w AS (
    SELECT event_id, user_id, event_time, amount FROM t
    WHERE CASE lower(trim(kind)) WHEN 'withdraw' THEN 'withdrawal' ELSE lower(trim(kind)) END = 'withdrawal' AND amount > 0
),
f AS (SELECT userId, day, (day + INTERVAL 1 DAY)::TIMESTAMPTZ AS available_at, cancel_ratio, notional, max_leverage FROM {daily_user_risk_profile})
SELECT w.event_id, w.user_id, w.event_time, w.amount, f.day AS feature_day, f.cancel_ratio, f.notional, f.max_leverage
FROM w ASOF LEFT JOIN f ON w.user_id = f.userId AND w.event_time >= f.available_at
