-- Database statements grouped by shape with literals masked (DuckDB dialect).
WITH s AS (SELECT * FROM {spans_distinct} WHERE map_contains(SpanAttributes, 'db.statement')),
p AS (
    SELECT trim(regexp_replace(regexp_replace(regexp_replace(SpanAttributes['db.statement'], '''(?:[^'']|'''')*''', '?', 'g'),
                '\b\d+(?:\.\d+)?\b', '?', 'g'), '\s+', ' ', 'g')) AS pattern, Duration / 1e6 AS ms
    FROM s
)
SELECT pattern, count(*) AS calls, avg(ms) AS avg_ms, max(ms) AS max_ms FROM p GROUP BY 1
