-- Every sentiment message decoded (DuckDB dialect): status 'scored' for a well-formed scored post,
-- 'unscored' for one lacking only score and label, NULL otherwise.
SELECT *,
    CASE WHEN jv IS NULL OR ts IS NULL THEN NULL
         WHEN label IS NULL AND raw_score IS NULL THEN 'unscored'
         WHEN label IN ('NEG', 'NEU', 'POS') AND TRY_CAST(raw_score AS DOUBLE) IS NOT NULL THEN 'scored'
    END AS status
FROM (
    SELECT kafka_offset, kafka_ts, value, jv,
        json_extract_string(jv, '$.post_id') AS post_id,
        json_extract_string(jv, '$.source') AS source,
        json_extract_string(jv, '$.token_symbol') AS token_symbol,
        CASE WHEN regexp_full_match(json_extract_string(jv, '$.event_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(json_extract_string(jv, '$.event_time'), '%Y-%m-%d %H:%M:%S') END AS ts,
        json_extract_string(jv, '$.text') AS text,
        json_extract_string(jv, '$.sentiment_score') AS raw_score,
        json_extract_string(jv, '$.sentiment_label') AS label,
        coalesce(TRY_CAST(json_extract_string(jv, '$.buzz') AS INTEGER), 0) AS buzz
    FROM (
        SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS jv
        FROM sentiment_messages
    )
)
