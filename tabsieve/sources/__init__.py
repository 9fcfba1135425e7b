"""Readers and writers for raw lines, tables, result files and shared scratch space."""
