-- Last quantity per symbol, side and price in each 100 ms window of deltas (DuckDB dialect).
SELECT symbol, make_timestamp((epoch_us(event_time) // 100000) * 100000) AS window_start, side, price,
       arg_max(qty, (seq, pos)) AS qty, max(seq) AS last_seq, count(*) AS changes
FROM {book_levels} WHERE update_type = 'delta'
GROUP BY 1, 2, 3, 4
