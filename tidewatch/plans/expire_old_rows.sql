-- Rows kept and removed by retention: trades 30 days before 2026-03-15, spans 72 hours before 2026-02-20 (DuckDB dialect).
SELECT 'trades' AS table_name,
       count(*) FILTER (WHERE event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2026-03-15 00:00:00+00') AS rows_kept,
       count(*) FILTER (WHERE NOT (event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2026-03-15 00:00:00+00')) AS rows_removed
FROM trades
UNION ALL
SELECT 'otel_spans',
       count(*) FILTER (WHERE Timestamp + INTERVAL 72 HOUR > TIMESTAMPTZ '2026-02-20 00:00:00+00'),
       count(*) FILTER (WHERE NOT (Timestamp + INTERVAL 72 HOUR > TIMESTAMPTZ '2026-02-20 00:00:00+00'))
FROM otel_spans
