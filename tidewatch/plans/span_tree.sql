-- Parent, depth and root of every span by walking parent links from the roots (DuckDB dialect).
WITH RECURSIVE s AS (SELECT TraceId, SpanId, ParentSpanId FROM {spans_distinct}),
linked AS (
    SELECT s.*, p.SpanId IS NOT NULL AS parent_exists
    FROM s LEFT JOIN s p ON p.TraceId = s.TraceId AND p.SpanId = s.ParentSpanId
),
walk(TraceId, SpanId, depth, root_span_id) AS (
    SELECT TraceId, SpanId, 0, SpanId FROM linked WHERE NOT parent_exists
    UNION ALL
    SELECT c.TraceId, c.SpanId, w.depth + 1, w.root_span_id
    FROM linked c JOIN walk w ON c.TraceId = w.TraceId AND c.ParentSpanId = w.SpanId
    WHERE c.parent_exists AND w.depth < 1000
)
SELECT l.TraceId, l.SpanId, l.ParentSpanId, l.parent_exists, w.depth::INTEGER AS depth, w.root_span_id
FROM linked l JOIN walk w USING (TraceId, SpanId)
