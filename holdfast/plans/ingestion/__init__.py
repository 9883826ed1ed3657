"""Customer data ingestion, export and validation."""
