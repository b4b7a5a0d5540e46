-- Order state events with a known side and status and a fill within [0, quantity] (DuckDB dialect).
SELECT event_time, user_id, order_id, symbol, side, type, price, quantity, filled_quantity, st AS status, metadata
FROM (SELECT *, upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st FROM user_orders)
WHERE side IN ('BUY', 'SELL')
  AND st IN ('NEW', 'PARTIALLY_FILLED', 'FILLED', 'CANCELED', 'REJECTED', 'EXPIRED')
  AND filled_quantity >= 0 AND filled_quantity <= quantity
