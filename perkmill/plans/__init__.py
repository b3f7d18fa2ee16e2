"""Utilities for tuning Spark execution plans without changing their results."""
