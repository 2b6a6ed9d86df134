"""Low-cost data quality checks based on sketches and samples."""
