"""Structured Streaming jobs: continuous tick ingestion and quote publishing."""
