"""Batch jobs that combine sources, operators and sinks."""
