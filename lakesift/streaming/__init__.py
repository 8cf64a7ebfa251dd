"""Structured Streaming versions of the jobs. Each can be stopped and resumed from its state folder."""
