-- Users with more than three distinct order messages in a one-minute window (DuckDB dialect).
WITH msgs AS (
    SELECT * FROM {orders_decoded}
    QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY kafka_offset) = 1
)
SELECT userId, date_trunc('minute', "timestamp") AS window_start, count(*) AS events
FROM msgs GROUP BY 1, 2 HAVING count(*) > 3
