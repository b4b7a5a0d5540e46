-- Actions of each distinct browser batch whose payload is a JSON array (DuckDB dialect).
WITH b AS (
    SELECT * FROM frontend_batches QUALIFY row_number() OVER (PARTITION BY batch_id) = 1
),
items AS (
    SELECT batch_id, unnest(json_extract(payload, '$[*]')) AS item
    FROM b WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
)
SELECT TRY_CAST(json_extract_string(item, '$.event_time') AS TIMESTAMPTZ) AS event_time,
       json_extract_string(item, '$.session_id') AS session_id,
       TRY_CAST(json_extract_string(item, '$.user_id') AS BIGINT) AS user_id,
       lower(json_extract_string(item, '$.event_type')) AS event_type,
       json_extract_string(item, '$.element') AS element,
       json_extract(item, '$.properties') AS properties_json,
       json_extract(item, '$.metadata')::VARCHAR AS metadata
FROM items WHERE json_type(item) = 'OBJECT'
