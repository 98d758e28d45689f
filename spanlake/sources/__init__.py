"""Readers and writers for the source tables, JSON archive, target and result files."""
