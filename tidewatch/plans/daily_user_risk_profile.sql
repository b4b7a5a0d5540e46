-- Daily order risk profile per user (DuckDB dialect); {orders_decoded} is the
-- accepted-order relation of orders_decoded.sql.
WITH msgs AS (
    SELECT * FROM {orders_decoded}
    QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY kafka_offset) = 1
)
SELECT
    userId,
    CAST("timestamp" AS DATE) AS day,
    count(*) FILTER (WHERE topic = 'futures.order.create.event') AS creates,
    count(*) FILTER (WHERE topic = 'futures.order.cancel.event') AS cancels,
    (count(*) FILTER (WHERE topic = 'futures.order.cancel.event'))::DOUBLE
        / count(*) FILTER (WHERE topic IN ('futures.order.create.event', 'futures.order.cancel.event')) AS cancel_ratio,
    coalesce(sum(enginePrice * engineAmount) FILTER (WHERE topic = 'futures.order.create.event'), 0) AS notional,
    sum(fee) AS fees,
    sum(marginAmount) FILTER (WHERE topic = 'futures.order.create.event') AS margin,
    max(leverage) FILTER (WHERE topic = 'futures.order.create.event') AS max_leverage,
    count(DISTINCT symbol) AS symbols
FROM msgs
GROUP BY 1, 2
