"""Spark jobs for a bank's reward programmes and for venue enrichment."""

__version__ = "0.1.0"
