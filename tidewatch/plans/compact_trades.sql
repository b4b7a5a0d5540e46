-- Compaction changes no content: the trades rows as a multiset (DuckDB dialect).
SELECT event_time, symbol, trade_id, price, quantity, side, taker, order_id, metadata FROM trades
