"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and returns a writer; the caller sets its trigger and starts it.
"""
