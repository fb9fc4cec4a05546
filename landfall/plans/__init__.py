"""Batch jobs that build and update the data lake."""
