"""Structured Streaming jobs that keep cleaned lists, counters and status
tables current as rows land in a folder."""
