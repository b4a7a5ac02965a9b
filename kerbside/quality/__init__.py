"""Data quality checks and feed monitoring."""
