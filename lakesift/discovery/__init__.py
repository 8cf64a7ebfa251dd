"""Table discovery, schema inference, profiling and drift detection for a directory tree of raw files."""
