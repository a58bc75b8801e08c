"""Streaming queries and reference SQL for their result tables."""
