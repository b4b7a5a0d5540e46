-- Trailing seven-day statistics of each user's earlier withdrawals and a z-score (DuckDB dialect).
WITH w AS (SELECT event_id, user_id, event_time, amount FROM {ingest_transfers} WHERE kind = 'withdrawal'),
s AS (
    SELECT a.event_id, a.user_id, a.event_time, a.amount,
           count(b.amount) AS n_prev, avg(b.amount) AS mean_prev, stddev_pop(b.amount) AS std_prev
    FROM w a LEFT JOIN w b ON a.user_id = b.user_id
        AND b.event_time >= a.event_time - INTERVAL 7 DAY AND b.event_time < a.event_time
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN n_prev >= 2 AND std_prev > 0 THEN (amount - mean_prev) / std_prev END AS zscore FROM s
