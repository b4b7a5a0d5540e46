-- Rows and characters of every order and sentiment message per topic and UTC day of broker time (DuckDB dialect).
WITH m AS (
    SELECT topic, kafka_ts, value FROM order_messages
    UNION ALL
    SELECT 'social_processed', kafka_ts, value FROM sentiment_messages
)
SELECT topic, CAST(kafka_ts AS DATE) AS day, count(*) AS n_rows, coalesce(sum(length(value)), 0)::BIGINT AS value_chars
FROM m GROUP BY 1, 2
