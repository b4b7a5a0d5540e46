-- Browser sessions split after more than 30 minutes of inactivity, summarized (DuckDB dialect).
WITH a AS (SELECT * FROM {frontend_checked} WHERE session_id IS NOT NULL AND event_time IS NOT NULL),
g AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS start
    FROM a WINDOW w AS (PARTITION BY session_id ORDER BY event_time)
),
p AS (SELECT *, sum(start) OVER (PARTITION BY session_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS part_no FROM g)
SELECT session_id, part_no::INTEGER AS part_no, max(user_id) AS user_id, min(event_time) AS start_time, max(event_time) AS end_time,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_s, count(*) AS n_actions,
       count(*) FILTER (WHERE event_type = 'click') AS n_clicks, count(*) FILTER (WHERE event_type = 'error') AS n_errors
FROM p GROUP BY 1, 2
