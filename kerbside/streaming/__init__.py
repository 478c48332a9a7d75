"""Structured Streaming jobs.

Each ``start_*`` function takes a :class:`~kerbside.streaming.runs.StreamRunConfig` and returns the
running query. A job restarted with the same checkpoint resumes where it stopped. No job drops late
records, and only online k-means depends on micro-batch boundaries.
"""
