"""Operators: DataFrame-to-DataFrame steps of pre-ingestion validation."""
