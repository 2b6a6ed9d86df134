"""Bronze ingestion and load audits."""
