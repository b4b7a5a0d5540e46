-- Valid book messages with bids by falling and asks by rising price, zero levels kept (DuckDB dialect).
WITH ok AS (
    SELECT * FROM book_updates
    WHERE update_type IN ('snapshot', 'delta') AND len(bids) + len(asks) > 0
      AND NOT EXISTS (SELECT 1 FROM {book_levels} l WHERE l.seq = book_updates.seq AND (l.price < 0 OR l.qty < 0))
),
l AS (SELECT * FROM {book_levels}),
b AS (SELECT seq, list({'price': price, 'qty': qty} ORDER BY price DESC, pos) AS bids FROM l WHERE side = 'bid' GROUP BY seq),
a AS (SELECT seq, list({'price': price, 'qty': qty} ORDER BY price, pos) AS asks FROM l WHERE side = 'ask' GROUP BY seq)
SELECT ok.event_time, ok.symbol, ok.seq, coalesce(b.bids, []) AS bids, coalesce(a.asks, []) AS asks, ok.update_type
FROM ok LEFT JOIN b USING (seq) LEFT JOIN a USING (seq)
