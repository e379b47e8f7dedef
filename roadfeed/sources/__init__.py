"""Readers for landed tables, feed snapshots and topic messages."""
