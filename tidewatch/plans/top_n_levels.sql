-- The best ten positive levels of each book message, equal prices in input order (DuckDB dialect).
WITH l AS (SELECT * FROM {book_levels} WHERE qty > 0),
b AS (SELECT seq, list({'price': price, 'qty': qty} ORDER BY price DESC, pos)[1:10] AS bids FROM l WHERE side = 'bid' GROUP BY seq),
a AS (SELECT seq, list({'price': price, 'qty': qty} ORDER BY price, pos)[1:10] AS asks FROM l WHERE side = 'ask' GROUP BY seq)
SELECT u.seq, u.symbol, u.event_time, u.update_type, coalesce(b.bids, []) AS bids, coalesce(a.asks, []) AS asks
FROM book_updates u LEFT JOIN b USING (seq) LEFT JOIN a USING (seq)
