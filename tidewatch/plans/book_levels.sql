-- One row per listed level of each book message with its position (DuckDB dialect).
SELECT seq, symbol, event_time, update_type, side, pos, l.price AS price, l.qty AS qty
FROM (
    SELECT seq, symbol, event_time, update_type, 'bid' AS side, generate_subscripts(bids, 1) - 1 AS pos, unnest(bids) AS l FROM book_updates
    UNION ALL
    SELECT seq, symbol, event_time, update_type, 'ask', generate_subscripts(asks, 1) - 1, unnest(asks) FROM book_updates
)
