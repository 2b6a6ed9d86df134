"""Monitoring for data quality issues that row-level rules cannot detect."""
