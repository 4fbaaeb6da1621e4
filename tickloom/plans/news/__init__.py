"""News: incremental feed ingestion, asset tagging, sentiment scoring and browsing."""
