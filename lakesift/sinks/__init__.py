"""Writers for CSV folders and individually named text files."""
