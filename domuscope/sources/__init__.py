"""Readers and writers for CSV source files, Parquet inputs and crash-safe versioned tables."""
