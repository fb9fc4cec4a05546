"""Readers for the raw inputs: record tables, SAS files, delimited text and code books."""
