-- Posts, buzz by label and buzz-weighted mean score per token and 30-minute bucket (DuckDB dialect).
WITH p AS (
    SELECT * FROM {sentiment_checked} WHERE status = 'scored'
    QUALIFY row_number() OVER (PARTITION BY kafka_offset) = 1
),
q AS (
    SELECT token_symbol, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket, label, TRY_CAST(raw_score AS DOUBLE)::FLOAT::DOUBLE AS score,
           CASE WHEN buzz = 0 THEN 1 ELSE buzz END AS w
    FROM p WHERE token_symbol IS NOT NULL AND token_symbol NOT IN ('', 'null')
)
SELECT token_symbol, bucket, count(*) AS posts,
       coalesce(sum(w) FILTER (WHERE label = 'NEG'), 0)::BIGINT AS neg_buzz,
       coalesce(sum(w) FILTER (WHERE label = 'NEU'), 0)::BIGINT AS neu_buzz,
       coalesce(sum(w) FILTER (WHERE label = 'POS'), 0)::BIGINT AS pos_buzz,
       sum(score * w) / sum(w) AS avg_score
FROM q GROUP BY 1, 2
