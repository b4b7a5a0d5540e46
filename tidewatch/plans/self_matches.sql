-- Legs of trades whose two legs have different orders of the same owner (DuckDB dialect).
WITH legs AS (SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id, order_id) = 1),
owners AS (SELECT order_id, max(user_id) AS user_id FROM user_orders GROUP BY order_id),
owned AS (SELECT l.*, o.user_id FROM legs l LEFT JOIN owners o USING (order_id)),
hits AS (
    SELECT DISTINCT trade_id FROM owned WHERE user_id IS NOT NULL
    GROUP BY trade_id, user_id HAVING count(DISTINCT order_id) >= 2
)
SELECT trade_id, order_id, symbol, event_time, user_id, upper(regexp_replace(side, '^\s+|\s+$', '', 'g')) AS side, price, quantity
FROM owned WHERE trade_id IN (SELECT trade_id FROM hits)
