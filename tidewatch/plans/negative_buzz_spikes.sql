-- Buckets whose negative buzz is more than three times that of the bucket 30 minutes earlier (DuckDB dialect).
WITH b AS (SELECT * FROM {sentiment_buzz})
SELECT c.token_symbol, c.bucket, c.neg_buzz, p.neg_buzz AS previous_neg_buzz, c.neg_buzz / p.neg_buzz AS ratio
FROM b c JOIN b p ON c.token_symbol = p.token_symbol AND p.bucket = c.bucket - INTERVAL 30 MINUTE
WHERE p.neg_buzz > 0 AND c.neg_buzz > 3 * p.neg_buzz
