-- The alert table restricted to its rules over orders, trades, transfers, logins and posts
-- (every rule except the log-based system_warning), with stable SHA-256 ids (DuckDB dialect).
WITH findings AS (
    SELECT 'new_ip_withdrawal' AS rule, 'user' AS entity_type, user_id::VARCHAR AS entity_id, login_time AS window_start, amount AS value
    FROM {new_ip_withdrawals}
    UNION ALL
    SELECT 'negative_buzz_spike', 'token', token_symbol, bucket, neg_buzz::DOUBLE FROM {negative_buzz_spikes}
    UNION ALL
    SELECT 'self_match', 'user', user_id::VARCHAR, min(event_time), max(quantity) FROM {self_matches} GROUP BY trade_id, user_id
    UNION ALL
    SELECT rule, 'user', user_id::VARCHAR, day::TIMESTAMPTZ, value FROM {apply_risk_policies}
    UNION ALL
    SELECT 'order_velocity', 'user', userId::VARCHAR, window_start::TIMESTAMPTZ, events::DOUBLE FROM {order_velocity}
    UNION ALL
    SELECT 'aggressive_cancels', 'user', userId::VARCHAR, day::TIMESTAMPTZ, cancel_ratio FROM {aggressive_cancels}
),
merged AS (SELECT rule, entity_type, entity_id, window_start, max(value) AS value FROM findings GROUP BY ALL)
SELECT sha256(concat_ws('|', rule, entity_type, entity_id, strftime(window_start, '%Y-%m-%dT%H:%M:%S.%f'))) AS alert_id,
       rule, entity_type, entity_id, window_start, value
FROM merged
