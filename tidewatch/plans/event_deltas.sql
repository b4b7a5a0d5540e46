-- The twenty attribute values whose share differs most between error spans and the rest (DuckDB dialect).
WITH s AS (SELECT *, StatusCode = 'STATUS_CODE_ERROR' AS sel FROM {spans_distinct}),
tot AS (SELECT count(*) FILTER (WHERE sel) AS ns, count(*) FILTER (WHERE NOT sel) AS nr FROM s),
pairs AS (
    SELECT sel, 'span.' || e.key AS attr, e.value AS value FROM s, unnest(map_entries(SpanAttributes)) AS t(e)
    UNION ALL
    SELECT sel, 'resource.' || e.key, e.value FROM s, unnest(map_entries(ResourceAttributes)) AS t(e)
),
c AS (
    SELECT attr, value, count(*) FILTER (WHERE sel) / (SELECT ns FROM tot)::DOUBLE AS sel_share,
           count(*) FILTER (WHERE NOT sel) / (SELECT nr FROM tot)::DOUBLE AS rest_share
    FROM pairs GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY abs(sel_share - rest_share) DESC, attr, value)::INTEGER AS rank, attr, value, sel_share, rest_share,
       sel_share - rest_share AS delta
FROM c ORDER BY rank LIMIT 20
