"""Continuous replication with Structured Streaming."""
