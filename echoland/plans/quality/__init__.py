"""Data quality queries for missing and malformed values, and their reference SQL."""
