"""Shared storage: locations, scratch space, exactly-once publishing and tables that support merges."""
