-- Latest event per spot order, ties to the larger fill and then the later lifecycle state (DuckDB dialect).
WITH e AS (
    SELECT *, upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st,
           coalesce(list_position(['NEW', 'PARTIALLY_FILLED', 'FILLED', 'CANCELED', 'REJECTED', 'EXPIRED'],
                                  upper(regexp_replace(status, '^\s+|\s+$', '', 'g'))), 0) AS rk
    FROM user_orders
)
SELECT order_id, user_id, symbol, side, st AS status, filled_quantity, quantity, event_time,
       st IN ('FILLED', 'CANCELED', 'REJECTED', 'EXPIRED') AS terminal
FROM e QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, filled_quantity DESC, rk DESC,
                                  st DESC, user_id DESC, symbol DESC, side DESC, quantity DESC) = 1
