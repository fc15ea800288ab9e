"""Structured Streaming jobs. Each takes a streaming DataFrame and a target, and returns the running query.

All jobs restart without losing or duplicating input: Spark retries an unfinished batch with the
same rows and batch ID, and every sink is idempotent.
"""
