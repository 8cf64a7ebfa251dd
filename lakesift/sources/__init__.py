"""Readers for raw text files, stored either in folders or as table rows."""
