"""Profiling of the raw inputs and data quality checks on the stored tables."""
