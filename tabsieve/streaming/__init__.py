"""Resumable Structured Streaming jobs for enrichment and scoring."""
