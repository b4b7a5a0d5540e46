"""Relational building blocks that Spark has no single operator for.

All are compositions of built-in DataFrame operations: interval joins through
time buckets, as-of joins through a union and an ordered window, trailing
windows split into bounded time chunks, gap sessionization and exact
interpolated quantiles.
"""
