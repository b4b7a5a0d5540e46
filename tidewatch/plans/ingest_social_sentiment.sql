-- social_sentiment rows: well-formed scored messages, no dedupe, no clipping (DuckDB dialect).
SELECT source, token_symbol, ts AS event_time, text, TRY_CAST(raw_score AS DOUBLE)::FLOAT AS sentiment_score,
       label AS sentiment_label, CASE label WHEN 'NEG' THEN -1 WHEN 'NEU' THEN 0 ELSE 1 END AS label_code, buzz
FROM {sentiment_checked} WHERE status = 'scored'
