-- Daily 0-100 user risk score from capped cancel ratio, leverage, notional and withdrawals (DuckDB dialect).
WITH p AS (SELECT * FROM {daily_user_risk_profile}),
t AS (
    SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
w AS (
    SELECT user_id, CAST(event_time AS DATE) AS day, sum(amount) AS withdrawn
    FROM t
    WHERE CASE lower(trim(kind)) WHEN 'withdraw' THEN 'withdrawal' ELSE lower(trim(kind)) END = 'withdrawal' AND amount > 0
    GROUP BY 1, 2
),
j AS (
    SELECT coalesce(p.userId, w.user_id) AS user_id, coalesce(p.day, w.day) AS day,
           CASE WHEN p.userId IS NULL THEN 0.0 ELSE p.cancel_ratio END AS cancel_ratio,
           CASE WHEN p.userId IS NULL THEN 0 ELSE p.max_leverage END AS max_leverage,
           CASE WHEN p.userId IS NULL THEN 0.0 ELSE p.notional END AS notional,
           coalesce(w.withdrawn, 0.0) AS withdrawn
    FROM p FULL JOIN w ON p.userId = w.user_id AND p.day = w.day
)
SELECT *, 100 * (least(coalesce(cancel_ratio, 0) / 1.0, 1) + least(coalesce(max_leverage, 0) / 125.0, 1)
                 + least(notional / 1000000.0, 1) + least(withdrawn / 100000.0, 1)) / 4 AS score
FROM j
