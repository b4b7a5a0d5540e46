-- Trade-page actions whose integer duration is at least one second (DuckDB dialect).
WITH a AS (SELECT * FROM {frontend_checked} WHERE session_id IS NOT NULL AND event_time IS NOT NULL)
SELECT session_id, event_time, event_type, properties_json->>'$.path' AS path, substr(properties_json->>'$.path', 8) AS symbol,
       (properties_json->>'$.dur_ms')::BIGINT AS dur_ms
FROM a
WHERE json_type(properties_json, '$.path') = 'VARCHAR' AND json_type(properties_json, '$.dur_ms') IN ('BIGINT', 'UBIGINT')
  AND starts_with(properties_json->>'$.path', '/trade/') AND (properties_json->>'$.dur_ms')::BIGINT >= 1000
