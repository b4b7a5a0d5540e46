-- Hourly requests, distinct traces and mean duration for the three busiest services (DuckDB dialect).
WITH s AS (SELECT * FROM {spans_distinct}),
top AS (SELECT ServiceName FROM s GROUP BY 1 ORDER BY count(*) DESC, ServiceName LIMIT 3)
SELECT ServiceName, date_trunc('hour', Timestamp) AS bucket, count(*) AS requests, count(DISTINCT TraceId) AS traces,
       avg(Duration) / 1e6 AS avg_duration_ms
FROM s WHERE ServiceName IN (SELECT ServiceName FROM top) GROUP BY 1, 2
