-- Trade legs with a BUY or SELL side (white space stripped, upper-cased) and positive price and quantity (DuckDB dialect).
SELECT event_time, symbol, trade_id, price, quantity, s AS side, CASE s WHEN 'BUY' THEN 1 ELSE 2 END AS side_code,
       taker, order_id, metadata
FROM (SELECT *, upper(regexp_replace(side, '^\s+|\s+$', '', 'g')) AS s FROM trades)
WHERE s IN ('BUY', 'SELL') AND price > 0 AND quantity > 0
