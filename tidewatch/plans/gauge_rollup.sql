-- Hourly average, minimum, maximum and last value per gauge series (DuckDB dialect).
WITH g AS (SELECT * FROM {points_distinct} WHERE MetricType = 'gauge' AND Value IS NOT NULL)
SELECT MetricName, ServiceName, ResourceAttributes['host.name'] AS host,
       array_to_string(list_transform(list_sort(map_entries(Attributes)), lambda e: e.key || '=' || coalesce(e.value, '')), ',') AS attrs,
       date_trunc('hour', TimeUnix) AS bucket, avg(Value) AS avg_value, min(Value) AS min_value, max(Value) AS max_value,
       arg_max(Value, TimeUnix) AS last_value, count(*) AS n_points
FROM g GROUP BY 1, 2, 3, 4, 5
