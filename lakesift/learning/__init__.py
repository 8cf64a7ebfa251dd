"""Lightweight Spark ML models for repairing and enriching delivered data."""
