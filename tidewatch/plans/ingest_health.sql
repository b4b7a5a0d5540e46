-- Rows, rejects and lag per order topic and day, with topic and overall totals (DuckDB dialect).
SELECT topic, CAST(kafka_ts AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE NOT accepted) AS rejects,
       avg(CASE WHEN accepted THEN (epoch_us(kafka_ts) - epoch_us("timestamp"::TIMESTAMPTZ)) / 1e6 END) AS avg_lag_s,
       max(CASE WHEN accepted THEN (epoch_us(kafka_ts) - epoch_us("timestamp"::TIMESTAMPTZ)) / 1e6 END) AS max_lag_s
FROM {orders_checked}
GROUP BY ROLLUP (topic, CAST(kafka_ts AS DATE))
