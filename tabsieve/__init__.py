"""Spark jobs for a job board's tab-separated data: log enrichment and response models."""

__version__ = "0.1.0"
