-- Users with more than ten owned fills in a one-hour window (DuckDB dialect).
WITH legs AS (SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id, order_id) = 1),
owners AS (SELECT order_id, max(user_id) AS user_id FROM user_orders GROUP BY order_id)
SELECT o.user_id, date_trunc('hour', l.event_time) AS window_start, count(*) AS fills, sum(l.quantity) AS quantity
FROM legs l JOIN owners o USING (order_id)
GROUP BY 1, 2 HAVING count(*) > 10
