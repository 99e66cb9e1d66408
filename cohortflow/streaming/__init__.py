"""Structured Streaming versions of the replication, view and change-feed jobs."""
