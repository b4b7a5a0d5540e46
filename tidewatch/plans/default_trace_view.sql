-- The standard trace listing with duration in whole milliseconds, halves to even (DuckDB dialect).
SELECT Timestamp, ServiceName, StatusCode, round_even(Duration / 1e6, 0)::BIGINT AS duration_ms, SpanName, TraceId, SpanId
FROM otel_spans
