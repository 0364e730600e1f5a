"""Restartable Structured Streaming services. Each stores its checkpoint and output tables in one folder."""
