"""Spark analytics on where an institution publishes and what it cites."""

__version__ = "0.1.0"
