-- Span rows with repeats (same trace and span id) counted once (DuckDB dialect).
SELECT * FROM otel_spans QUALIFY row_number() OVER (PARTITION BY TraceId, SpanId) = 1
