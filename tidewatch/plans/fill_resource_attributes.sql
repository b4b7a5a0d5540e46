-- Span resource attributes with absent default keys filled in; present keys keep their value (DuckDB dialect).
SELECT TraceId, SpanId,
       map_concat(MAP {'host.name': 'unknown-host', 'deployment.environment': 'dev', 'cloud.region': 'local'}, ResourceAttributes) AS ResourceAttributes
FROM otel_spans
