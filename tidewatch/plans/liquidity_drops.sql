-- Minutes whose last usable snapshot halves top-ten depth or widens the spread by half (DuckDB dialect).
WITH l AS (SELECT * FROM {book_levels} WHERE update_type = 'snapshot' AND qty > 0),
rk AS (
    SELECT *, row_number() OVER (PARTITION BY seq, side ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END, pos) AS r FROM l
),
s AS (
    SELECT seq, any_value(symbol) AS symbol, any_value(event_time) AS event_time,
           sum(qty) FILTER (WHERE r <= 10) AS depth,
           max(price) FILTER (WHERE side = 'bid') AS bid, min(price) FILTER (WHERE side = 'ask') AS ask
    FROM rk GROUP BY seq
),
u AS (SELECT *, (ask - bid) / ((ask + bid) / 2) AS spread FROM s WHERE bid IS NOT NULL AND ask IS NOT NULL),
m AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start, depth, spread FROM u
    QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('minute', event_time) ORDER BY event_time DESC, seq DESC) = 1
),
p AS (SELECT *, lag(depth) OVER w AS pd, lag(spread) OVER w AS ps FROM m WINDOW w AS (PARTITION BY symbol ORDER BY window_start))
SELECT symbol, window_start, 'depth_drop' AS reason, depth AS value, pd AS previous FROM p WHERE depth < 0.5 * pd
UNION ALL
SELECT symbol, window_start, 'spread_widen', spread, ps FROM p WHERE spread > 1.5 * ps
