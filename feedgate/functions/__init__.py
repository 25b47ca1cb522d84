"""Column functions: CSV text handling and date checks, all built-in Spark expressions."""
