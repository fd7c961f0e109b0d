"""Sinks for topics, tables and the console."""
