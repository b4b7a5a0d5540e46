-- Posts per token and minute cut into scoring requests of at most 500 (DuckDB dialect).
WITH p AS (
    SELECT * FROM {sentiment_checked} WHERE status IS NOT NULL AND post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY kafka_offset) = 1
),
n AS (
    SELECT token_symbol, date_trunc('minute', ts) AS minute, post_id, ts,
           row_number() OVER (PARTITION BY token_symbol, date_trunc('minute', ts) ORDER BY ts, post_id) AS rn
    FROM p
)
SELECT token_symbol, minute, ((rn - 1) // 500 + 1)::INTEGER AS batch_no, count(*)::INTEGER AS n_posts,
       list(post_id ORDER BY rn) AS post_ids
FROM n GROUP BY 1, 2, 3
