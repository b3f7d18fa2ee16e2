"""Executor-side code that processes bounded sets of rows. Spark handles partitioning and shuffles."""
