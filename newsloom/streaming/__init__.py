"""Structured Streaming jobs that ingest captures or articles from landing folders."""
