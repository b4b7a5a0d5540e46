-- Replayed accepted orders whose message identity is missing from the table loaded before 2026-02-15 (DuckDB dialect).
WITH d AS (SELECT * FROM {orders_decoded}),
existing AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM d WHERE kafka_ts < TIMESTAMPTZ '2026-02-15 00:00:00+00'),
replay AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset) = 1)
SELECT topic, kafka_partition, kafka_offset, orderId, userId, symbol, "timestamp"
FROM replay r WHERE NOT EXISTS (
    SELECT 1 FROM existing e WHERE e.topic = r.topic AND e.kafka_partition = r.kafka_partition AND e.kafka_offset = r.kafka_offset)
