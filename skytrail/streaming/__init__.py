"""Structured Streaming jobs that ingest the message feed into the fact tables."""
