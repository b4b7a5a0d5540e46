-- Requests, errors and exact interpolated latency percentiles per service and span name (DuckDB dialect).
SELECT ServiceName, SpanName, count(*) AS requests, count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR') AS errors,
       (count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR'))::DOUBLE / count(*) AS error_rate,
       quantile_cont(Duration / 1e6, 0.5) AS p50_ms, quantile_cont(Duration / 1e6, 0.95) AS p95_ms,
       quantile_cont(Duration / 1e6, 0.99) AS p99_ms
FROM {spans_distinct} GROUP BY 1, 2
