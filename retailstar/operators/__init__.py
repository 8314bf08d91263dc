"""Operators: conforming, master preparation, enrichment, keys, dimensions,
facts, analytics helpers and quality checks."""
