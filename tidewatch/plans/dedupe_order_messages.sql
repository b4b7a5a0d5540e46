-- One row per (topic, value) with earliest broker time, smallest offset and copy count (DuckDB dialect).
SELECT topic, value, min(kafka_offset) AS kafka_offset, min(kafka_ts) AS kafka_ts, count(*) AS n_copies
FROM order_messages GROUP BY topic, value
