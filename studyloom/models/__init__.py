"""Spark ML jobs that train models on the study tables."""
