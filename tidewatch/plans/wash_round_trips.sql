-- Buy and sell legs of one owner and symbol in different trades within five minutes, quantities within 1% (DuckDB dialect).
WITH legs AS (SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id, order_id) = 1),
owners AS (SELECT order_id, max(user_id) AS user_id FROM user_orders GROUP BY order_id),
owned AS (
    SELECT l.*, o.user_id, upper(regexp_replace(l.side, '^\s+|\s+$', '', 'g')) AS s
    FROM legs l JOIN owners o USING (order_id)
)
SELECT b.user_id, b.symbol, b.trade_id AS buy_trade_id, b.order_id AS buy_order_id, s.trade_id AS sell_trade_id,
       s.order_id AS sell_order_id, b.event_time AS buy_time, s.event_time AS sell_time, b.quantity AS buy_qty, s.quantity AS sell_qty
FROM owned b JOIN owned s ON b.user_id = s.user_id AND b.symbol = s.symbol
WHERE b.s = 'BUY' AND s.s = 'SELL' AND b.trade_id <> s.trade_id
  AND abs(epoch_us(s.event_time) - epoch_us(b.event_time)) <= 300000000
  AND abs(b.quantity - s.quantity) <= 0.01 * greatest(b.quantity, s.quantity)
