"""Spark jobs for the chat and gift logs of a live-broadcast site."""

__version__ = "0.1.0"
