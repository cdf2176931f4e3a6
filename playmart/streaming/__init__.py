"""Structured Streaming pipelines for continuous loading and live reports.

Each `start_*` function takes streaming DataFrames from any source and keeps warehouse tables up to date.
Writes are exactly-once: a query can be stopped or killed at any point and restarted on the same warehouse without
losing or duplicating rows. Without an `interval` it processes the available data and stops, which suits scheduled runs.
"""
