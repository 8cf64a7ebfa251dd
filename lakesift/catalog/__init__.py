"""Sync Spark's catalog with a directory tree of raw files and read its tables by name."""
