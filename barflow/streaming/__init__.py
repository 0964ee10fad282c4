"""Incremental jobs on Structured Streaming: price upserts and the landing cleaners."""
