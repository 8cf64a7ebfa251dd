"""Generic DataFrame operators, independent of file formats and datasets."""
