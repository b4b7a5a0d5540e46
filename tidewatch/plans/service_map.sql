-- Calls between services: spans whose parent belongs to another service (DuckDB dialect).
SELECT p.ServiceName AS caller, s.ServiceName AS callee, count(*) AS calls, count(*) FILTER (WHERE s.StatusCode = 'STATUS_CODE_ERROR') AS errors,
       (count(*) FILTER (WHERE s.StatusCode = 'STATUS_CODE_ERROR'))::DOUBLE / count(*) AS error_rate,
       avg(s.Duration / 1e6) AS avg_ms, quantile_cont(s.Duration / 1e6, 0.95) AS p95_ms
FROM {spans_distinct} s JOIN {spans_distinct} p ON p.TraceId = s.TraceId AND p.SpanId = s.ParentSpanId
WHERE p.ServiceName <> s.ServiceName GROUP BY 1, 2
