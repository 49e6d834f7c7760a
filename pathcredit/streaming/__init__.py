"""Structured Streaming jobs that keep a warehouse's tables up to date.

Each job takes a streaming DataFrame and a warehouse and returns the started query. By default it
processes the available data and stops, so a scheduler can run it; with an ``interval`` it keeps
running. A job can be stopped at any time and restarted without losing or duplicating rows.
"""
