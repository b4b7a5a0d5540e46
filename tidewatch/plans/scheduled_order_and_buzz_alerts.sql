-- Scheduled alerts at 2026-02-20 00:00 UTC for the order-velocity and buzz-spike rules: input
-- before the run time, windows ending by it (DuckDB dialect).
WITH msgs AS (
    SELECT * FROM {orders_decoded}
    WHERE "timestamp" < TIMESTAMP '2026-02-20 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY kafka_offset) = 1
),
velocity AS (
    SELECT 'order_velocity' AS rule, 'user' AS entity_type, userId::VARCHAR AS entity_id,
           date_trunc('minute', "timestamp") AS window_start, count(*)::DOUBLE AS value
    FROM msgs GROUP BY 3, 4 HAVING count(*) > 3
),
posts AS (
    SELECT * FROM {sentiment_checked} WHERE status = 'scored' AND ts < TIMESTAMP '2026-02-20 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY kafka_offset) = 1
),
b AS (
    SELECT token_symbol, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket,
           coalesce(sum(CASE WHEN buzz = 0 THEN 1 ELSE buzz END) FILTER (WHERE label = 'NEG'), 0) AS neg_buzz
    FROM posts WHERE token_symbol IS NOT NULL AND token_symbol NOT IN ('', 'null') GROUP BY 1, 2
),
spikes AS (
    SELECT 'negative_buzz_spike' AS rule, 'token' AS entity_type, c.token_symbol AS entity_id, c.bucket AS window_start, c.neg_buzz::DOUBLE AS value
    FROM b c JOIN b p ON c.token_symbol = p.token_symbol AND p.bucket = c.bucket - INTERVAL 30 MINUTE
    WHERE p.neg_buzz > 0 AND c.neg_buzz > 3 * p.neg_buzz AND c.bucket + INTERVAL 30 MINUTE <= TIMESTAMP '2026-02-20 00:00:00'
),
f AS (
    SELECT * FROM velocity WHERE window_start + INTERVAL 1 MINUTE <= TIMESTAMP '2026-02-20 00:00:00'
    UNION ALL SELECT * FROM spikes
)
SELECT sha256(concat_ws('|', rule, entity_type, entity_id, strftime(window_start, '%Y-%m-%dT%H:%M:%S.%f'))) AS alert_id,
       rule, entity_type, entity_id, window_start::TIMESTAMPTZ AS window_start, value
FROM f
