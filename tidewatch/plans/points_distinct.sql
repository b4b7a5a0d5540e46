-- Metric points with redelivered copies (same series, time and type) counted once; maps compared as sets (DuckDB dialect).
SELECT * FROM metric_points
QUALIFY row_number() OVER (PARTITION BY MetricName, ServiceName, list_sort(map_entries(ResourceAttributes))::VARCHAR,
                                        list_sort(map_entries(Attributes))::VARCHAR, TimeUnix, MetricType) = 1
