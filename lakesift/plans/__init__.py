"""Batch jobs from raw files to CSV: routing, conversion, validation and reshaping."""
