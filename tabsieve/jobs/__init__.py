"""Batch jobs that read from input paths and write only to named subdirectories of an output directory."""
