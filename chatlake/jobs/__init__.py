"""Batch jobs that write tables. Every job is safe to interrupt at any point and rerun."""
