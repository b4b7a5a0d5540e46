-- The five posts with most buzz, then shortest text, then smallest id, per token and minute (DuckDB dialect).
WITH p AS (
    SELECT * FROM {sentiment_checked} WHERE status IS NOT NULL AND post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY kafka_offset) = 1
),
r AS (
    SELECT token_symbol, date_trunc('minute', ts) AS minute, post_id, buzz, coalesce(length(text), 0)::INTEGER AS text_chars,
           row_number() OVER (PARTITION BY token_symbol, date_trunc('minute', ts) ORDER BY buzz DESC, coalesce(length(text), 0), post_id) AS rank
    FROM p
)
SELECT token_symbol, minute, rank::INTEGER AS rank, post_id, buzz, text_chars FROM r WHERE rank <= 5
