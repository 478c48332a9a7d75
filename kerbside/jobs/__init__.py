"""Batch jobs that read from source paths, apply operators and write the results."""
