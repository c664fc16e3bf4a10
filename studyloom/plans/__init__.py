"""Batch jobs. Each takes ``(spark, source, settings)`` and returns its result as a DataFrame."""
