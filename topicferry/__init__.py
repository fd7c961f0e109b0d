"""Relay, publish, consume and audit message topics with PySpark."""

__version__ = "0.1.0"
