-- Thirty-minute market bars beside thirty-minute sentiment buzz per symbol (DuckDB dialect).
WITH legs AS (SELECT DISTINCT * FROM trades WHERE taker),
m AS (
    SELECT symbol, time_bucket(INTERVAL 30 MINUTE, event_time) AS bucket, sum(quantity) AS volume,
           sum(price * quantity) / sum(quantity) AS vwap, count(DISTINCT trade_id) AS trades
    FROM legs GROUP BY 1, 2
),
s AS (SELECT token_symbol || 'USDT' AS symbol, bucket, posts, neg_buzz, avg_score FROM {sentiment_buzz})
SELECT coalesce(m.symbol, s.symbol) AS symbol, coalesce(m.bucket, s.bucket) AS bucket, volume, vwap, trades, posts, neg_buzz, avg_score
FROM m FULL JOIN s ON m.symbol = s.symbol AND m.bucket = s.bucket
