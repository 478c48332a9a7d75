"""Kerbside: cluster, enrich and report on ride pickups with PySpark batch and streaming jobs."""

__version__ = "0.1.0"
