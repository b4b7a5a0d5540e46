-- Increase and per-second rate of cumulative counters per series; a decrease is a reset (DuckDB dialect).
WITH s AS (
    SELECT MetricName, ServiceName, ResourceAttributes['host.name'] AS host, Attributes['route'] AS route, TimeUnix, Value
    FROM {points_distinct} WHERE MetricType = 'sum'
),
l AS (
    SELECT *, lag(Value) OVER w AS pv, lag(TimeUnix) OVER w AS pt
    FROM s WINDOW w AS (PARTITION BY MetricName, ServiceName, host, route ORDER BY TimeUnix)
)
SELECT MetricName, ServiceName, host, route, TimeUnix,
       CASE WHEN Value < pv THEN Value ELSE Value - pv END AS increase,
       CASE WHEN Value < pv THEN Value ELSE Value - pv END / ((epoch_us(TimeUnix) - epoch_us(pt)) / 1e6) AS rate_per_s,
       Value < pv AS reset
FROM l WHERE pt IS NOT NULL
