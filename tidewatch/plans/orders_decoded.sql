-- Accepted order messages (see orders_checked.sql), DuckDB dialect.
SELECT * EXCLUDE (accepted) FROM {orders_checked} WHERE accepted
