-- One alert per (rule, user, day) whose daily profile metric breaches the policy (DuckDB dialect).
WITH p AS (SELECT * FROM {daily_user_risk_profile}),
metrics AS (
    SELECT userId, day, 'cancel_ratio' AS metric, cancel_ratio::DOUBLE AS value FROM p
    UNION ALL SELECT userId, day, 'max_leverage', max_leverage::DOUBLE FROM p
    UNION ALL SELECT userId, day, 'notional', notional::DOUBLE FROM p
    UNION ALL SELECT userId, day, 'symbols', symbols::DOUBLE FROM p
),
policies(rule, metric, op, threshold, severity) AS (VALUES
    ('high_cancel_ratio', 'cancel_ratio', '>', 0.8, 'medium'),
    ('high_leverage', 'max_leverage', '>=', 100.0, 'high'),
    ('large_notional', 'notional', '>', 1000000.0, 'high'),
    ('many_symbols', 'symbols', '>', 10.0, 'low'))
SELECT rule, userId AS user_id, day, m.metric, value, threshold::DOUBLE AS threshold, severity
FROM metrics m JOIN policies USING (metric)
WHERE value IS NOT NULL AND CASE op WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold END
