-- Snapshots kept once a minute per symbol, or when best bid or ask moved by more than 0.1% (DuckDB dialect).
WITH l AS (SELECT * FROM {book_levels} WHERE update_type = 'snapshot' AND qty > 0),
s AS (
    SELECT u.seq, u.symbol, u.event_time,
           (SELECT max(price) FROM l WHERE l.seq = u.seq AND side = 'bid') AS best_bid,
           (SELECT min(price) FROM l WHERE l.seq = u.seq AND side = 'ask') AS best_ask
    FROM book_updates u WHERE update_type = 'snapshot'
),
p AS (
    SELECT *, lag(best_bid) OVER w AS pb, lag(best_ask) OVER w AS pa,
           row_number() OVER (PARTITION BY symbol, date_trunc('minute', event_time) ORDER BY event_time, seq) = 1 AS first_in_minute
    FROM s WINDOW w AS (PARTITION BY symbol ORDER BY event_time, seq)
)
SELECT seq, symbol, event_time, best_bid, best_ask, CASE WHEN first_in_minute THEN 'first_in_minute' ELSE 'moved' END AS reason
FROM p
WHERE first_in_minute OR coalesce(abs(best_bid - pb) > 0.001 * abs(pb), false) OR coalesce(abs(best_ask - pa) > 0.001 * abs(pa), false)
